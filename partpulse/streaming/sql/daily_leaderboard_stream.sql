-- uses: activity_records
SELECT business_day, sales_region,
    row_number() OVER (
        PARTITION BY business_day, sales_region
        ORDER BY gross_revenue DESC, team_no NULLS FIRST, team_name NULLS FIRST,
            supervisor_name NULLS FIRST
    ) AS row_no,
    * EXCLUDE (business_day, sales_region),
    coalesce({100 * order_count / interactions}, 0)::DOUBLE AS conversion,
    coalesce({gross_revenue / order_count}, 0) AS aov
FROM (
    SELECT ((ts AT TIME ZONE 'UTC') - INTERVAL 4 HOUR)::DATE AS business_day,
        sales_region, team_no, team_name, supervisor_name,
        sum(order_count)::BIGINT AS order_count,
        coalesce(sum(gross_revenue), 0)::DECIMAL(28,2) AS gross_revenue,
        sum(interactions)::BIGINT AS interactions
    FROM activity_records WHERE ts IS NOT NULL GROUP BY ALL
)
