-- uses: price_changes, storefront_brands
SELECT DISTINCT manufacturer_id, top_20, brand, mpn, ptype_id, ptype_group_id, category,
    today_vendor_id, vendor_name, current_quantity,
    current_cost, previous_cost, cost_pct, current_price, previous_price, price_pct
FROM price_changes JOIN storefront_brands USING (manufacturer_id)
WHERE (cost_pct > 4.99 OR price_pct > 4.99) AND current_quantity <> 0
