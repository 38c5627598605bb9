-- uses: agent_reports
WITH lines AS (
    SELECT *, 'agent' AS row_level, agent_no::TEXT AS agent_label FROM agent_reports
    UNION ALL BY NAME
    SELECT period_name, sales_region, team_no, 'team_total' AS row_level, 'Total' AS agent_label,
        '' AS agent_name, '' AS team_name,
        coalesce(sum(order_count), 0)::BIGINT AS order_count,
        sum(gross_revenue)::DECIMAL(28,2) AS gross_revenue,
        coalesce(sum(interactions), 0)::BIGINT AS interactions
    FROM agent_reports WHERE team_no IS NOT NULL GROUP BY period_name, sales_region, team_no
)
SELECT period_name, sales_region,
    row_number() OVER (
        PARTITION BY period_name, sales_region ORDER BY team_no NULLS FIRST, lines.row_no NULLS LAST
    ) AS row_no,
    row_level, agent_label, agent_no, agent_name, team_no, team_name,
    order_count, gross_revenue, interactions,
    coalesce({100 * order_count / interactions}, 0)::DOUBLE AS conversion,
    coalesce({gross_revenue / order_count}, 0) AS aov
FROM lines
