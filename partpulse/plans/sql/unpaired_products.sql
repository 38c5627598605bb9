-- uses: lookback_baseline
WITH versions AS (FROM lookback_baseline WHERE source_table = 'product'),
newer AS (
    SELECT DISTINCT p.* FROM product_versions p JOIN versions ON version_no = current_version
), older AS (
    SELECT DISTINCT p.* FROM product_versions p JOIN versions ON version_no = baseline_version
), paired AS (
    SELECT unnest([c.id, p.id]) AS id
    FROM newer c JOIN older p USING (manufacturer_id, mpn, today_vendor_id, original_vendor_id)
    WHERE c.forsale <> 'no' AND p.forsale <> 'no'
)
SELECT coalesce(c.id, p.id) AS id,
    CASE
        WHEN p.id IS NULL THEN 'new'
        WHEN c.id IS NULL THEN 'removed'
        WHEN coalesce(p.forsale, 'no') = 'no' THEN 'listed'
        WHEN coalesce(c.forsale, 'no') = 'no' THEN 'delisted'
        WHEN (c.manufacturer_id = p.manufacturer_id) IS NULL OR (c.mpn = p.mpn) IS NULL
            OR (c.today_vendor_id = p.today_vendor_id) IS NULL
            OR (c.original_vendor_id = p.original_vendor_id) IS NULL THEN 'null_key'
        WHEN c.today_vendor_id <> p.today_vendor_id THEN 'vendor_switched'
        ELSE 'key_changed'
    END AS reason,
    if(c.id IS NULL, p.manufacturer_id, c.manufacturer_id) AS manufacturer_id,
    if(c.id IS NULL, p.mpn, c.mpn) AS mpn,
    c.today_vendor_id AS current_vendor_id, p.today_vendor_id AS previous_vendor_id,
    c.today_price AS current_price, p.today_price AS previous_price
FROM newer c FULL JOIN older p ON c.id = p.id
WHERE (c.forsale <> 'no' OR p.forsale <> 'no') AND coalesce(c.id, p.id) NOT IN (FROM paired)
