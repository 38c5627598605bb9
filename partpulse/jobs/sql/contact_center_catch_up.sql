-- uses: activity_records, regional_reports
WITH runs AS (
    SELECT audience, period_name, run_ts,
        date_trunc(period_name, run_ts - INTERVAL 4 HOUR) + INTERVAL 4 HOUR AS since,
        date_trunc('day', run_ts - INTERVAL 4 HOUR) + INTERVAL 4 HOUR AS midnight,
        if(period_name = 'day', run_ts, midnight) AS until
    FROM (
        SELECT *, TIMESTAMP '2026-03-16 19:00:00' + to_hours(unnest(range(24))) AS run_ts
        FROM regional_reports
    )
)
SELECT *, coalesce({100 * order_count / interactions}, 0)::DOUBLE AS conversion,
    coalesce({gross_revenue / order_count}, 0) AS aov
FROM (
    SELECT run_ts, audience, period_name,
        coalesce(sum(order_count), 0)::BIGINT AS order_count,
        coalesce(sum(gross_revenue), 0)::DECIMAL(28,2) AS gross_revenue,
        coalesce(sum(interactions), 0)::BIGINT AS interactions
    FROM runs
    LEFT JOIN activity_records ON sales_region = audience
        AND received_ts AT TIME ZONE 'UTC' <= run_ts
        AND ts AT TIME ZONE 'UTC' >= since AND ts AT TIME ZONE 'UTC' < until
    GROUP BY ALL
)
