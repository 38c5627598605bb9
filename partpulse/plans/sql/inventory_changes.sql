-- uses: inventory_comparisons
SELECT * EXCLUDE (scheduled, version_no, baseline_version, shipping_version, shipping_baseline)
FROM inventory_comparisons WHERE scheduled
