-- The five mean changes of every brand and vendor, as text.
-- uses: inventory_changes
SELECT entity_kind, entity_id,
    {sum(quantity_pct::DECIMAL(28,2)) / count(*)} || '%' AS mean_quantity_change,
    {sum(cost_pct::DECIMAL(28,2)) / count(*)} || '%' AS mean_cost_change,
    {sum(price_pct::DECIMAL(28,2)) / count(*)} || '%' AS mean_price_change,
    {sum(ship_cost_pct::DECIMAL(28,2)) / count(*)} || '%' AS mean_ship_cost_change,
    {sum(ship_price_pct::DECIMAL(28,2)) / count(*)} || '%' AS mean_ship_price_change
FROM (
    SELECT *, unnest(['brand', 'vendor']) AS entity_kind,
        unnest([manufacturer_id, today_vendor_id]) AS entity_id
    FROM inventory_changes
)
GROUP BY ALL
