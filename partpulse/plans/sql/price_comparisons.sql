-- The product pairs of every merge at 24 hours, and of the newest merge at every lookback.
-- uses: lookback_choices, named_offers
SELECT k.recency, k.lookback_hours, k.version_no, k.baseline_version,
    c.id, c.manufacturer_id, c.brand, c.mpn, c.ptype_id, c.ptype_group_id, c.category,
    c.today_vendor_id, c.vendor_name,
    c.total_quantity AS current_quantity, p.total_quantity AS previous_quantity,
    c.today_cost AS current_cost, p.today_cost AS previous_cost,
    coalesce({100 * (current_cost - previous_cost) / previous_cost}, 0)::DOUBLE AS cost_pct,
    (cost_pct <> 0)::INT AS cost_mark,
    c.today_price AS current_price, p.today_price AS previous_price,
    coalesce({100 * (current_price - previous_price) / previous_price}, 0)::DOUBLE AS price_pct,
    (price_pct <> 0)::INT AS price_mark
FROM lookback_choices k
JOIN named_offers c ON c.version_no = k.version_no
JOIN named_offers p ON p.version_no = k.baseline_version
    AND p.manufacturer_id = c.manufacturer_id AND p.mpn = c.mpn
    AND p.today_vendor_id = c.today_vendor_id AND p.original_vendor_id = c.original_vendor_id
WHERE k.source_table = 'product' AND (k.recency = 1 OR k.lookback_hours = 24)
