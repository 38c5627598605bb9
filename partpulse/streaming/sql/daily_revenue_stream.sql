-- uses: named_sales
SELECT order_date, entity_kind, source_name, count(*) AS line_count,
    sum(gross_revenue)::DECIMAL(28,2) AS gross_revenue
FROM named_sales WHERE order_date IS NOT NULL GROUP BY ALL
