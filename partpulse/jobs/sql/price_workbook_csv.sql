-- uses: brand_increase_detail, vendor_increase_detail
SELECT '20260317T183000Z' AS run_id, sheet, top_20, * EXCLUDE (sheet, top_20)
FROM (
    SELECT 'Brands by MPN' AS sheet, * FROM brand_increase_detail
    UNION ALL BY NAME
    SELECT 'Vendors by MPN' AS sheet, * FROM vendor_increase_detail
)
