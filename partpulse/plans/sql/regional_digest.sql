-- uses: team_leaderboards, regional_reports
WITH cells AS (
    SELECT sales_region AS audience, period_name, row_no,
        [
            team_no::TEXT, team_name, supervisor_name, conversion::TEXT || '%',
            order_count::TEXT, gross_revenue::TEXT, interactions::TEXT, aov::TEXT
        ] AS texts,
        [concat(t).replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;') FOR t IN texts]
            AS escaped
    FROM team_leaderboards
)
SELECT audience, period_name, title, count(row_no) AS team_rows,
    coalesce(
        string_agg('<tr><td>' || array_to_string(escaped, '</td><td>') || '</td></tr>', ''
            ORDER BY row_no),
        ''
    ) AS html_rows
FROM regional_reports LEFT JOIN cells USING (audience, period_name)
GROUP BY ALL
