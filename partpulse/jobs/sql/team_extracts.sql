-- uses: agent_reports
SELECT team_no, period_name, count(*) AS report_rows, count(DISTINCT agent_no) AS agent_count,
    coalesce(sum(order_count), 0)::BIGINT AS order_count,
    sum(gross_revenue)::DECIMAL(28,2) AS gross_revenue,
    coalesce(sum(interactions), 0)::BIGINT AS interactions
FROM agent_reports WHERE team_no IS NOT NULL GROUP BY ALL
