-- uses: debounced_choices
SELECT source_table, commit_op, version_no AS current_version, baseline_version,
    baseline_age_seconds, baseline_version IS NOT NULL AS enough_history
FROM debounced_choices
WHERE recency = 1
