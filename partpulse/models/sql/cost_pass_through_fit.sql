-- uses: product_states
WITH observations AS (
    SELECT c.manufacturer_id, {100 * (c.today_cost - p.today_cost) / p.today_cost} AS x,
        {100 * (c.today_price - p.today_price) / p.today_price} AS y
    FROM product_states c JOIN product_states p ON p.id = c.id AND p.version_no = c.previous_version
    WHERE c.today_cost > 0 AND c.today_price > 0 AND p.today_cost > 0 AND p.today_price > 0
)
SELECT manufacturer_id, observation_count, xy / xx AS pass_through,
    xy * xy / nullif(xx * yy, 0) AS r_squared
FROM (
    SELECT manufacturer_id, count(*) AS observation_count,
        sum(x * x)::DOUBLE AS xx, sum(x * y)::DOUBLE AS xy, sum(y * y)::DOUBLE AS yy
    FROM observations WHERE x <> 0 AND manufacturer_id IS NOT NULL GROUP BY ALL
)
