-- uses: current_increases
SELECT * EXCLUDE (storefront, entity_kind)
    RENAME (entity_id AS manufacturer_id, entity_name AS brand)
FROM current_increases
WHERE storefront = 'cars.example' AND entity_kind = 'brand'
