-- uses: price_changes, vendor_increase_summary
SELECT row_number() OVER (ORDER BY top_20 DESC, today_vendor_id) AS row_no,
    today_vendor_id, top_20, vendor_name,
    {cost / n} || '%' AS mean_cost_change, {price / n} || '%' AS mean_price_change
FROM (
    SELECT today_vendor_id, count(*) AS n,
        sum(cost_pct::DECIMAL(28,2)) AS cost, sum(price_pct::DECIMAL(28,2)) AS price
    FROM price_changes GROUP BY ALL
)
JOIN vendor_increase_summary USING (today_vendor_id)
WHERE cost > 4.99 * n OR price > 4.99 * n
