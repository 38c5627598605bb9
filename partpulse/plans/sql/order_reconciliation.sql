-- uses: sale_lines, activity_records
WITH books AS (
    SELECT order_id, count(*) AS n,
        coalesce(sum(gross_revenue), 0)::DECIMAL(28,2) AS booked_revenue
    FROM sale_lines WHERE order_id IS NOT NULL GROUP BY ALL
), claims AS (
    SELECT order_id, count(*) AS n,
        coalesce(sum(gross_revenue), 0)::DECIMAL(28,2) AS claimed_revenue
    FROM activity_records WHERE order_id IS NOT NULL GROUP BY ALL
)
SELECT order_id, coalesce(b.n, 0) AS line_count, coalesce(c.n, 0) AS claim_count,
    booked_revenue, claimed_revenue,
    (claimed_revenue - booked_revenue)::DECIMAL(28,2) AS revenue_gap,
    CASE
        WHEN c.n IS NULL THEN 'books_only'
        WHEN b.n IS NULL THEN 'claims_only'
        WHEN revenue_gap = 0 THEN 'equal'
        ELSE 'different'
    END AS outcome
FROM books b FULL JOIN claims c USING (order_id)
