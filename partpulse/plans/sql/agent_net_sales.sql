WITH claims AS (
    SELECT order_id, activity_id, sales_region, team_no, agent_no FROM agent_activity
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts NULLS LAST, activity_id) = 1
)
SELECT date_trunc('month', order_date)::DATE AS month_start, activity_id IS NOT NULL AS claimed,
    sales_region, team_no, agent_no,
    count(DISTINCT order_id) FILTER (order_type = 'Sale') AS sold_orders,
    count(DISTINCT order_id) FILTER (order_type = 'Return') AS returned_orders,
    coalesce(sum(gross_revenue) FILTER (order_type = 'Sale'), 0)::DECIMAL(28,2) AS sales_revenue,
    coalesce(sum(gross_revenue) FILTER (order_type = 'Return'), 0)::DECIMAL(28,2) AS return_revenue,
    coalesce(sum(gross_revenue), 0)::DECIMAL(28,2) AS net_revenue
FROM revenue_lines LEFT JOIN claims USING (order_id)
WHERE order_type IN ('Sale', 'Return') GROUP BY ALL
