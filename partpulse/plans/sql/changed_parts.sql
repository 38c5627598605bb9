-- The pairs in which any of the five measures changed.
-- uses: inventory_changes
SELECT manufacturer_id, brand, mpn, ptype_id, ptype_group_id, category,
    today_vendor_id, vendor_name, current_quantity, previous_quantity, quantity_pct,
    current_cost, previous_cost, cost_pct, current_price, previous_price, price_pct,
    current_ship_cost, previous_ship_cost, ship_cost_pct,
    current_ship_price, previous_ship_price, ship_price_pct, out_of_stock_mark
FROM inventory_changes
WHERE quantity_mark + cost_mark + price_mark + ship_cost_mark + ship_price_mark > 0
