-- uses: increase_counts
WITH sizes AS (
    SELECT version_no, today_vendor_id AS entity_id, count(DISTINCT mpn) AS carried
    FROM product_versions GROUP BY ALL
)
SELECT version_no, baseline_version, entity_kind, entity_id,
    if(entity_kind = 'brand', matched_mpn, carried) AS total_mpn,
    cost_up_count, {100 * cost_up_count / total_mpn}::DOUBLE AS cost_up_share,
    price_up_count, {100 * price_up_count / total_mpn}::DOUBLE AS price_up_share
FROM increase_counts LEFT JOIN sizes USING (version_no, entity_id)
WHERE lookback_hours = 24 AND storefront = 'cars.example'
    AND cost_up_share > 4.99 AND price_up_share > 4.99
