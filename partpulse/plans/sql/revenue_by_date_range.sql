-- uses: sale_lines
WITH ranges (range_name, first_day, last_day) AS (VALUES
    ('today', DATE '2026-03-17', DATE '2026-03-17'),
    ('last_30_days', DATE '2026-02-15', DATE '2026-03-17'),
    ('month_to_date', DATE '2026-03-01', DATE '2026-03-17'),
    ('year_to_date', DATE '2026-01-01', DATE '2026-03-17'),
    ('custom_months', DATE '2025-11-01', DATE '2026-01-31')
)
SELECT *, coalesce({gross_revenue / order_count}, 0) AS aov
FROM (
    SELECT range_name, brand, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
        coalesce(sum(gross_revenue), 0)::DECIMAL(28,2) AS gross_revenue
    FROM ranges JOIN sale_lines ON order_date BETWEEN first_day AND last_day
    GROUP BY ALL
)
