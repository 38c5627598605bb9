-- Brand and vendor names ranked by their sales of the last 30 days.
-- uses: named_sales, known_names
SELECT *,
    row_number() OVER (
        PARTITION BY entity_kind
        ORDER BY gross_revenue DESC NULLS LAST, source_name NULLS LAST, entity_id NULLS LAST
    )::INT AS revenue_rank
FROM (
    SELECT entity_kind, source_name, sum(gross_revenue)::DECIMAL(28,2) AS gross_revenue
    FROM named_sales WHERE order_date >= DATE '2026-02-15' GROUP BY ALL
)
LEFT JOIN known_names USING (entity_kind, source_name)
