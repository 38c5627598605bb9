-- The stored product versions with their position, neighbours and commit time.
SELECT version_no, row_number() OVER ascending AS place,
    lag(version_no) OVER ascending AS previous_version,
    lead(version_no) OVER ascending AS next_version, commit_ts AT TIME ZONE 'UTC' AS committed
FROM (SELECT DISTINCT version_no FROM product_versions)
LEFT JOIN (FROM table_commits WHERE source_table = 'product') USING (version_no)
WINDOW ascending AS (ORDER BY version_no)
