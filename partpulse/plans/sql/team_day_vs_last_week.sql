-- uses: activity_records, time_ranges
WITH spans AS (
    SELECT ts >= since AS is_current, sales_region, team_no,
        coalesce(sum(order_count), 0)::BIGINT AS sold,
        coalesce(sum(gross_revenue), 0)::DECIMAL(28,2) AS revenue,
        coalesce(sum(interactions), 0)::BIGINT AS contacts
    FROM activity_records
    JOIN time_ranges ON ts >= since AND ts < until
        OR ts >= since - INTERVAL 168 HOUR AND ts < until - INTERVAL 168 HOUR
    WHERE range_name = 'day' GROUP BY ALL
)
SELECT coalesce(c.sales_region, p.sales_region) AS sales_region,
    coalesce(c.team_no, p.team_no) AS team_no,
    c.sold AS current_orders, p.sold AS previous_orders,
    coalesce({100 * (c.sold - p.sold) / p.sold}, 0)::DOUBLE AS orders_pct,
    c.revenue AS current_revenue, p.revenue AS previous_revenue,
    coalesce({100 * (c.revenue - p.revenue) / p.revenue}, 0)::DOUBLE AS revenue_pct,
    c.contacts AS current_interactions, p.contacts AS previous_interactions,
    coalesce({100 * (c.contacts - p.contacts) / p.contacts}, 0)::DOUBLE AS interactions_pct
FROM (FROM spans WHERE is_current) c
FULL JOIN (FROM spans WHERE NOT is_current) p
    ON c.sales_region IS NOT DISTINCT FROM p.sales_region
    AND c.team_no IS NOT DISTINCT FROM p.team_no
