-- uses: numbered_loads
SELECT c.source_table, c.commit_op, c.recency, c.version_no,
    c.commit_ts AT TIME ZONE 'UTC' AS commit_ts,
    o.version_no AS older_version, c.seconds - o.seconds AS gap_seconds
FROM numbered_loads c
LEFT JOIN numbered_loads o ON o.source_table = c.source_table AND o.commit_op = c.commit_op
    AND o.recency = c.recency + 1 AND o.recency <= 20
WHERE c.recency <= 20
