-- uses: agent_reports
SELECT * EXCLUDE (period_name) FROM agent_reports WHERE period_name = 'day'
