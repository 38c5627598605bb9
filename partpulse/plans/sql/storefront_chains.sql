-- Every whole chain from a part to a storefront.
SELECT d.storefront, s.manufacturer_id, s.mpn, v.vehicle_id
FROM product_source s
JOIN mpn_product l ON l.manufacturer_id = s.manufacturer_id AND l.sku = s.mpn
JOIN product_vehicle v ON v.product_id = l.id
JOIN catalog_domain d ON d.catalog_vehicle_id = v.vehicle_id
WHERE d.storefront IS NOT NULL
