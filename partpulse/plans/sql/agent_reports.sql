-- The agent reports of all three periods.
-- uses: period_records
SELECT period_name, sales_region,
    row_number() OVER (
        PARTITION BY period_name, sales_region
        ORDER BY team_name NULLS FIRST, gross_revenue DESC, agent_no NULLS FIRST,
            agent_name NULLS FIRST, team_no NULLS FIRST, supervisor_name NULLS FIRST
    ) AS row_no,
    * EXCLUDE (period_name, sales_region),
    coalesce({100 * order_count / interactions}, 0)::DOUBLE AS conversion,
    coalesce({gross_revenue / order_count}, 0) AS aov
FROM (
    SELECT period_name, sales_region, agent_no, agent_name, team_no, team_name,
        if(period_name = 'year', NULL, supervisor_name) AS supervisor_name,
        sum(order_count)::BIGINT AS order_count,
        coalesce(sum(gross_revenue), 0)::DECIMAL(28,2) AS gross_revenue,
        sum(interactions)::BIGINT AS interactions
    FROM period_records GROUP BY ALL
)
