-- uses: debounced_baseline
WITH rates AS (
    SELECT version_no = current_version AS is_current, product_id, vendor_id, shipping_zone_id,
        max(coalesce(shipping_cost, 0)) AS cost, max(coalesce(shipping_price, 0)) AS price
    FROM shipping_versions
    JOIN debounced_baseline ON version_no IN (current_version, baseline_version)
    WHERE source_table = 'shipping' AND commit_op <> 'MERGE'
        AND product_id IS NOT NULL AND vendor_id IS NOT NULL AND shipping_zone_id IS NOT NULL
    GROUP BY ALL
)
SELECT vendor_id, shipping_zone_id,
    count(*) - count(p.cost) AS added, count(*) - count(c.cost) AS dropped,
    count(c.cost = p.cost) AS kept,
    count(*) FILTER (c.cost > p.cost) AS cost_up, count(*) FILTER (c.cost < p.cost) AS cost_down,
    count(*) FILTER (c.price > p.price) AS price_up,
    count(*) FILTER (c.price < p.price) AS price_down
FROM (FROM rates WHERE is_current) c
FULL JOIN (FROM rates WHERE NOT is_current) p USING (product_id, vendor_id, shipping_zone_id)
GROUP BY vendor_id, shipping_zone_id
