-- uses: price_comparisons
SELECT * EXCLUDE (recency, lookback_hours, version_no, baseline_version)
FROM price_comparisons
WHERE recency = 1 AND lookback_hours = 24
