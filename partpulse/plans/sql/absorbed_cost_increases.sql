-- uses: price_changes
SELECT DISTINCT id, manufacturer_id, brand, mpn, today_vendor_id, vendor_name, current_quantity,
    current_cost, previous_cost, cost_pct, current_price, previous_price, price_pct,
    {100 * (current_price - current_cost) / current_price}::DOUBLE AS current_margin,
    {100 * (previous_price - previous_cost) / previous_price}::DOUBLE AS previous_margin,
    coalesce(current_price < current_cost, false) AS below_cost
FROM price_changes
WHERE cost_pct > 5 AND price_pct <= 0
