-- uses: lookback_choices
SELECT source_table, version_no AS current_version, baseline_version, baseline_age_seconds,
    baseline_version IS NOT NULL AS enough_history
FROM lookback_choices
WHERE recency = 1 AND lookback_hours = 24
