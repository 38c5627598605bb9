WITH contents AS (
    SELECT 'product' AS source_table, version_no, count(*) AS n, count(DISTINCT id) AS products
    FROM product_versions GROUP BY version_no
    UNION ALL
    SELECT 'shipping', version_no, count(*), count(DISTINCT product_id)
    FROM shipping_versions GROUP BY version_no
)
SELECT source_table, version_no,
    CASE WHEN commit_ts IS NULL THEN 'unlogged' WHEN n IS NULL THEN 'expired' ELSE 'stored' END
        AS archive_status,
    commit_ts AT TIME ZONE 'UTC' AS commit_ts, commit_op,
    coalesce(n, 0) AS stored_rows, coalesce(products, 0) AS product_count
FROM contents FULL JOIN table_commits USING (source_table, version_no)
WHERE source_table IN ('product', 'shipping')
