-- Large rises per comparison, storefront and brand or vendor.
-- uses: price_comparisons, storefront_parts
SELECT recency, lookback_hours, version_no, baseline_version, storefront,
    entity_kind, entity_id, entity_name, count(DISTINCT mpn) AS matched_mpn,
    count(*) FILTER (cost_pct > 5) AS cost_up_count,
    count(*) FILTER (price_pct > 5) AS price_up_count
FROM (
    SELECT *, unnest(['brand', 'vendor']) AS entity_kind,
        unnest([manufacturer_id, today_vendor_id]) AS entity_id,
        unnest([brand, vendor_name]) AS entity_name
    FROM (SELECT DISTINCT * FROM price_comparisons)
    JOIN storefront_parts USING (manufacturer_id, mpn)
)
GROUP BY ALL
