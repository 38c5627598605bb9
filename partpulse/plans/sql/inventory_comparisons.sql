-- The product pairs, with shipping rates, for each choice of versions.
-- uses: inventory_versions, named_offers
SELECT k.*, c.id, c.manufacturer_id, c.brand, c.mpn, c.ptype_id, c.ptype_group_id, c.category,
    c.today_vendor_id, c.vendor_name,
    c.total_quantity AS current_quantity, p.total_quantity AS previous_quantity,
    coalesce({100 * (current_quantity - previous_quantity) / previous_quantity}, 0)::DOUBLE
        AS quantity_pct,
    (quantity_pct <> 0)::INT AS quantity_mark,
    if(previous_quantity <> 0 AND current_quantity = 0, 1, 0) AS out_of_stock_mark,
    if(previous_quantity = 0 AND current_quantity <> 0, 1, 0) AS in_stock_mark,
    c.today_cost AS current_cost, p.today_cost AS previous_cost,
    coalesce({100 * (current_cost - previous_cost) / previous_cost}, 0)::DOUBLE AS cost_pct,
    (cost_pct <> 0)::INT AS cost_mark,
    c.today_price AS current_price, p.today_price AS previous_price,
    coalesce({100 * (current_price - previous_price) / previous_price}, 0)::DOUBLE AS price_pct,
    (price_pct <> 0)::INT AS price_mark,
    coalesce(cs.shipping_cost, 0) AS current_ship_cost,
    coalesce(ps.shipping_cost, 0) AS previous_ship_cost,
    coalesce({100 * (current_ship_cost - previous_ship_cost) / previous_ship_cost}, 0)::DOUBLE
        AS ship_cost_pct,
    (ship_cost_pct <> 0)::INT AS ship_cost_mark,
    coalesce(cs.shipping_price, 0) AS current_ship_price,
    coalesce(ps.shipping_price, 0) AS previous_ship_price,
    coalesce({100 * (current_ship_price - previous_ship_price) / previous_ship_price}, 0)::DOUBLE
        AS ship_price_pct,
    (ship_price_pct <> 0)::INT AS ship_price_mark
FROM inventory_versions k
JOIN named_offers c ON c.version_no = k.version_no
JOIN named_offers p ON p.version_no = k.baseline_version
    AND p.manufacturer_id = c.manufacturer_id AND p.mpn = c.mpn
    AND p.today_vendor_id = c.today_vendor_id AND p.original_vendor_id = c.original_vendor_id
LEFT JOIN shipping_versions cs ON cs.version_no = k.shipping_version AND cs.shipping_zone_id = 1
    AND cs.product_id = c.id AND cs.vendor_id = c.today_vendor_id
LEFT JOIN shipping_versions ps ON ps.version_no = k.shipping_baseline AND ps.shipping_zone_id = 1
    AND ps.product_id = p.id AND ps.vendor_id = p.today_vendor_id
