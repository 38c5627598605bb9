-- uses: price_changes
WITH moves AS (
    SELECT *, unnest(['cost', 'price']) AS metric, unnest([cost_pct, price_pct]) AS pct
    FROM (SELECT DISTINCT * FROM price_changes)
), owned AS (
    SELECT 'brand' AS entity_kind, manufacturer_id AS entity_id, brand AS entity_name, metric, pct
    FROM moves
    UNION ALL
    SELECT 'vendor', today_vendor_id, vendor_name, metric, pct FROM moves
)
SELECT entity_kind, entity_id, entity_name, metric,
    count(*) FILTER (pct < -5) AS large_falls,
    count(*) FILTER (pct >= -5 AND pct < 0) AS small_falls,
    count(*) FILTER (pct = 0) AS unchanged,
    count(*) FILTER (pct > 0 AND pct <= 5) AS small_rises,
    count(*) FILTER (pct > 5) AS large_rises
FROM owned GROUP BY ALL
