-- Merges and replacements, numbered from the newest within each table and operation.
SELECT *, floor(epoch(commit_ts))::BIGINT AS seconds,
    row_number() OVER (
        PARTITION BY source_table, commit_op ORDER BY commit_ts DESC, version_no DESC
    )::INT AS recency
FROM table_commits
WHERE commit_op IN ('MERGE', 'CREATE OR REPLACE TABLE AS SELECT')
