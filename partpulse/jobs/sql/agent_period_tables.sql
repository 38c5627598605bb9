-- uses: period_records
SELECT *, coalesce({100 * order_count / interactions}, 0)::DOUBLE AS conversion,
    coalesce({gross_revenue / order_count}, 0) AS aov
FROM (
    SELECT period_name, sales_region, team_no, team_name, supervisor_name, agent_no, agent_name,
        sum(order_count)::BIGINT AS order_count,
        coalesce(sum(gross_revenue), 0)::DECIMAL(28,2) AS gross_revenue,
        sum(interactions)::BIGINT AS interactions
    FROM period_records GROUP BY ALL
)
