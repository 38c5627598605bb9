-- uses: sale_lines
WITH days AS (
    SELECT order_date AS report_date, lag(order_date) OVER (ORDER BY order_date) AS day_before
    FROM sale_lines WHERE order_date IS NOT NULL GROUP BY order_date
), lists AS (
    SELECT report_date, day_before, brand, sum(gross_revenue)::DECIMAL(28,2) AS revenue,
        row_number() OVER (
            PARTITION BY report_date ORDER BY revenue DESC NULLS LAST, brand NULLS LAST
        )::INT AS revenue_rank
    FROM days JOIN sale_lines ON order_date BETWEEN report_date - 30 AND report_date
    GROUP BY report_date, day_before, brand
    QUALIFY revenue_rank <= 20
)
SELECT l.report_date, l.revenue_rank, l.brand, l.revenue AS gross_revenue,
    e.report_date IS NULL AS entered
FROM lists l
LEFT JOIN lists e ON e.report_date = l.day_before AND e.brand IS NOT DISTINCT FROM l.brand
