-- uses: sale_lines
WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS own_month,
        (own_month + INTERVAL 1 MONTH)::DATE AS next_month, brand,
        coalesce(sum(gross_revenue), 0)::DECIMAL(28,2) AS revenue
    FROM sale_lines WHERE order_date <= DATE '2026-03-17' GROUP BY own_month, brand
)
SELECT coalesce(c.own_month, p.next_month) AS month_start, coalesce(c.brand, p.brand) AS brand,
    c.revenue AS current_revenue, p.revenue AS previous_revenue,
    coalesce({100 * (c.revenue - p.revenue) / p.revenue}, 0)::DOUBLE AS revenue_pct,
    CASE
        WHEN p.revenue IS NULL THEN 'current_only'
        WHEN c.revenue IS NULL THEN 'previous_only'
        ELSE 'both'
    END AS presence
FROM months c
FULL JOIN months p ON p.next_month = c.own_month AND p.brand IS NOT DISTINCT FROM c.brand
WHERE month_start <= DATE '2026-03-01'
