-- uses: live_catalog, storefront_parts
SELECT DISTINCT p.id, p.manufacturer_id, p.mpn, p.total_quantity,
    CASE
        WHEN NOT EXISTS (
            FROM product_source s WHERE s.manufacturer_id = p.manufacturer_id AND s.mpn = p.mpn
        ) THEN 'no_source'
        WHEN NOT EXISTS (
            FROM mpn_product l WHERE l.manufacturer_id = p.manufacturer_id AND l.sku = p.mpn
        ) THEN 'no_listing'
        WHEN NOT EXISTS (
            FROM mpn_product l JOIN product_vehicle v ON v.product_id = l.id
            WHERE l.manufacturer_id = p.manufacturer_id AND l.sku = p.mpn
                AND v.vehicle_id IS NOT NULL
        ) THEN 'no_vehicle'
        ELSE 'not_on_storefront'
    END AS gap
FROM live_catalog p
ANTI JOIN (FROM storefront_parts WHERE storefront = 'cars.example') USING (manufacturer_id, mpn)
WHERE forsale <> 'no'
