-- uses: activity_records
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour_start, sales_region,
    count(*) AS activity_count, count(*) FILTER (late) AS late_count,
    coalesce(sum(order_count) FILTER (late), 0)::BIGINT AS late_orders,
    coalesce(sum(gross_revenue) FILTER (late), 0)::DECIMAL(28,2) AS late_revenue,
    coalesce(sum(interactions) FILTER (late), 0)::BIGINT AS late_interactions,
    max(received_ts) AT TIME ZONE 'UTC' AS complete_ts
FROM (SELECT *, received_ts > ts + INTERVAL 7200 SECOND AS late FROM activity_records)
GROUP BY hour_start, sales_region
HAVING late_count > 0
