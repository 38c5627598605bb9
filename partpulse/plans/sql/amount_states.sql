-- Each product's cost and price in each version, one row per metric.
-- uses: product_states
SELECT *, unnest(['cost', 'price']) AS metric, unnest([today_cost, today_price]) AS amount
FROM product_states
