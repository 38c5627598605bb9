-- uses: price_changes, vendor_increase_summary
SELECT DISTINCT today_vendor_id, top_20, c.vendor_name, manufacturer_id, brand, mpn,
    ptype_id, ptype_group_id, category, current_quantity,
    current_cost, previous_cost, cost_pct, current_price, previous_price, price_pct
FROM price_changes c JOIN vendor_increase_summary USING (today_vendor_id)
WHERE (cost_pct > 4.99 OR price_pct > 4.99) AND current_quantity <> 0
