-- The product rows that are for sale, with their three names.
SELECT p.*, b.entity_name AS brand, c.entity_name AS category, v.entity_name AS vendor_name
FROM product_versions p
LEFT JOIN catalog_names b ON b.entity_kind = 'brand' AND b.entity_id = p.manufacturer_id
LEFT JOIN catalog_names c ON c.entity_kind = 'category' AND c.entity_id = p.ptype_group_id
LEFT JOIN catalog_names v ON v.entity_kind = 'vendor' AND v.entity_id = p.today_vendor_id
WHERE forsale <> 'no'
