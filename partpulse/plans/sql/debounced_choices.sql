-- The baseline of every load, as if it were the newest.
-- uses: numbered_loads
SELECT c.*, b.version_no AS baseline_version, c.seconds - b.seconds AS baseline_age_seconds
FROM numbered_loads c
LEFT JOIN numbered_loads s ON s.source_table = c.source_table AND s.commit_op = c.commit_op
    AND s.recency = c.recency + 1
LEFT JOIN numbered_loads b ON b.source_table = c.source_table AND b.commit_op = c.commit_op
    AND b.recency = c.recency + if(c.seconds - s.seconds < 3600, 2, 1)
