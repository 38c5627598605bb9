WITH chosen AS (
    SELECT source_table, version_no FROM table_commits
    WHERE commit_ts <= TIMESTAMPTZ '2026-03-17 07:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY source_table ORDER BY commit_ts DESC, version_no DESC
    ) = 1
), rates AS (
    SELECT * FROM shipping_versions JOIN chosen USING (version_no)
    WHERE source_table = 'shipping' AND shipping_zone_id = 1
)
SELECT p.* EXCLUDE (version_no, forsale),
    coalesce(shipping_price, 0) AS shipping_price, coalesce(shipping_cost, 0) AS shipping_cost
FROM product_versions p
LEFT JOIN rates ON product_id = id AND vendor_id = today_vendor_id
WHERE forsale <> 'no'
    AND p.version_no = (SELECT version_no FROM chosen WHERE source_table = 'product')
