-- The entities that the newest merge alerts, for every lookback and storefront.
-- uses: increase_counts, catalog_sizes
SELECT lookback_hours, baseline_version, storefront, entity_kind, entity_id, entity_name,
    base AS total_mpn,
    cost_up_count, {100 * cost_up_count / base}::DOUBLE AS cost_up_share,
    price_up_count, {100 * price_up_count / base}::DOUBLE AS price_up_share
FROM (
    SELECT *, if(entity_kind = 'brand', matched_mpn, total_mpn) AS base
    FROM increase_counts LEFT JOIN catalog_sizes USING (entity_kind, entity_id)
)
WHERE recency = 1 AND cost_up_share > 4.99 AND price_up_share > 4.99
