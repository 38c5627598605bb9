-- uses: price_changes, storefront_brands
SELECT row_number() OVER (ORDER BY top_20 DESC, manufacturer_id) AS row_no,
    manufacturer_id, top_20, brand,
    {cost / n} || '%' AS mean_cost_change, {price / n} || '%' AS mean_price_change
FROM (
    SELECT manufacturer_id, brand, count(*) AS n,
        sum(cost_pct::DECIMAL(28,2)) AS cost, sum(price_pct::DECIMAL(28,2)) AS price
    FROM price_changes GROUP BY ALL
)
JOIN storefront_brands USING (manufacturer_id)
WHERE cost > 4.99 * n OR price > 4.99 * n
