-- The four versions to compare: now (scheduled), and at the time of each merge.
-- uses: debounced_choices
WITH merges AS (FROM debounced_choices WHERE source_table = 'product' AND commit_op = 'MERGE'),
rates AS (FROM debounced_choices WHERE source_table = 'shipping' AND commit_op <> 'MERGE'),
chosen AS (
    SELECT true AS scheduled, m.version_no, m.baseline_version,
        r.version_no AS shipping_version, r.baseline_version AS shipping_baseline
    FROM merges m JOIN rates r USING (recency) WHERE recency = 1
    UNION ALL
    SELECT false, m.version_no, m.baseline_version, r.version_no, r.baseline_version
    FROM merges m JOIN rates r ON r.commit_ts <= m.commit_ts
    QUALIFY r.recency = min(r.recency) OVER (PARTITION BY m.version_no)
)
SELECT * FROM chosen WHERE baseline_version IS NOT NULL AND shipping_baseline IS NOT NULL
