-- The baseline of every merge, as if it were the newest, for several lookbacks.
-- uses: numbered_loads
WITH nearest AS (
    SELECT c.*, lookback_hours, o.recency AS place, o.seconds AS place_seconds
    FROM (SELECT *, unnest([6, 24, 48, 72]) AS lookback_hours FROM numbered_loads) c
    LEFT JOIN numbered_loads o ON o.source_table = c.source_table AND o.commit_op = c.commit_op
        AND o.recency BETWEEN c.recency + 1 AND c.recency + 19
    WHERE c.commit_op = 'MERGE'
    QUALIFY row_number() OVER (
        PARTITION BY c.source_table, c.version_no, lookback_hours
        ORDER BY abs(c.seconds - 3600 * lookback_hours - o.seconds), o.recency
    ) = 1
)
SELECT n.source_table, n.recency, n.version_no, n.lookback_hours,
    b.version_no AS baseline_version, n.seconds - b.seconds AS baseline_age_seconds
FROM nearest n
LEFT JOIN numbered_loads f ON f.source_table = n.source_table AND f.commit_op = n.commit_op
    AND f.recency = n.place - 1
LEFT JOIN numbered_loads b ON b.source_table = n.source_table AND b.commit_op = n.commit_op
    AND b.recency = if(f.seconds - n.place_seconds < 900, n.place - 1, n.place)
