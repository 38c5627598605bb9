-- uses: activity_records
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour_start,
    sales_region, team_no, team_name, supervisor_name, agent_no, agent_name,
    count(*) AS activity_count, coalesce(sum(order_count), 0)::BIGINT AS order_count,
    coalesce(sum(gross_revenue), 0)::DECIMAL(28,2) AS gross_revenue,
    coalesce(sum(interactions), 0)::BIGINT AS interactions
FROM activity_records WHERE ts IS NOT NULL GROUP BY ALL
