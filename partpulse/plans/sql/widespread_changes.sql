-- The brands, vendors and categories that each comparison alerts.
-- uses: inventory_comparisons, storefront_parts
SELECT * FROM (
    SELECT scheduled, version_no, baseline_version, shipping_version, shipping_baseline, storefront,
        entity_kind, entity_id, entity_name, count(DISTINCT mpn) AS matched_mpn,
        {100 * sum(in_stock_mark) / count(DISTINCT mpn)}::DOUBLE AS in_stock_share,
        {100 * sum(out_of_stock_mark) / count(DISTINCT mpn)}::DOUBLE AS out_of_stock_share,
        {100 * sum(cost_mark) / count(DISTINCT mpn)}::DOUBLE AS cost_share,
        {100 * sum(price_mark) / count(DISTINCT mpn)}::DOUBLE AS price_share,
        {100 * sum(ship_cost_mark) / count(DISTINCT mpn)}::DOUBLE AS ship_cost_share,
        {100 * sum(ship_price_mark) / count(DISTINCT mpn)}::DOUBLE AS ship_price_share
    FROM (
        SELECT *, unnest(['brand', 'vendor', 'category']) AS entity_kind,
            unnest([manufacturer_id, today_vendor_id, ptype_group_id]) AS entity_id,
            unnest([brand, vendor_name, category]) AS entity_name
        FROM (SELECT DISTINCT * FROM inventory_comparisons)
        JOIN storefront_parts USING (manufacturer_id, mpn)
        WHERE storefront = 'cars.example'
    )
    GROUP BY ALL
)
WHERE greatest(*COLUMNS('_share$')) >= 5
