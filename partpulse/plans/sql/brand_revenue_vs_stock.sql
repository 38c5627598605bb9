-- uses: ranked_names, live_catalog
WITH sold AS (
    SELECT entity_id AS manufacturer_id, gross_revenue AS revenue
    FROM ranked_names WHERE entity_kind = 'brand' AND entity_id IS NOT NULL
), stock AS (
    SELECT manufacturer_id, count(*) AS offered, count(*) FILTER (total_quantity > 0) AS stocked,
        sum(total_quantity * today_price) FILTER (total_quantity > 0) AS worth
    FROM (SELECT DISTINCT * FROM live_catalog)
    WHERE forsale <> 'no' AND manufacturer_id IS NOT NULL GROUP BY ALL
)
SELECT manufacturer_id, coalesce(revenue, 0) AS gross_revenue, coalesce(offered, 0) AS for_sale,
    coalesce(stocked, 0) AS in_stock, coalesce(worth, 0)::DECIMAL(28,2) AS stock_value,
    if(revenue > 0, {stock_value / revenue}, NULL)::DOUBLE AS stock_to_sales
FROM sold FULL JOIN stock USING (manufacturer_id)
