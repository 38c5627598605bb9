-- Each live row once under its brand and once under its vendor.
-- uses: live_catalog
SELECT 'brand' AS entity_kind, manufacturer_id AS entity_id, id, mpn
FROM live_catalog WHERE manufacturer_id IS NOT NULL
UNION ALL
SELECT 'vendor', today_vendor_id, id, mpn
FROM live_catalog WHERE today_vendor_id IS NOT NULL
