-- uses: price_changes
WITH RECURSIVE passes AS (
    SELECT manufacturer_id, 0 AS pass, (100 * price_pct::DECIMAL(28,2))::HUGEINT AS x
    FROM price_changes WHERE price_pct <> 0
    UNION ALL
    SELECT manufacturer_id, pass + 1, x
    FROM (
        SELECT *, (n * x - s) * (n * x - s) * (n - 1) <= 9 * n * (n * q - s * s) AS kept
        FROM (
            SELECT *, count(*) OVER brand AS n, sum(x) OVER brand AS s, sum(x * x) OVER brand AS q
            FROM passes WINDOW brand AS (PARTITION BY manufacturer_id)
        )
    )
    QUALIFY kept AND NOT bool_and(kept) OVER (PARTITION BY manufacturer_id)
)
SELECT manufacturer_id, max(n) AS change_count, min(n) AS kept_count, max(pass) AS removal_rounds,
    arg_min(mean, pass) AS plain_mean, arg_max(mean, pass) AS clipped_mean
FROM (
    SELECT manufacturer_id, pass, count(*) AS n, {sum(x) / (100 * n)}::DOUBLE AS mean
    FROM passes GROUP BY manufacturer_id, pass
)
GROUP BY manufacturer_id
