-- uses: activity_records, time_ranges
WITH lines AS (
    SELECT range_name, 'region' AS row_level, a.*
    FROM time_ranges JOIN activity_records a ON ts >= since AND ts < until
    UNION ALL
    SELECT range_name, 'total', a.* REPLACE (NULL AS sales_region)
    FROM time_ranges LEFT JOIN activity_records a ON ts >= since AND ts < until
)
SELECT *, coalesce({100 * order_count / interactions}, 0)::DOUBLE AS conversion,
    coalesce({gross_revenue / order_count}, 0) AS aov
FROM (
    SELECT range_name, row_level, sales_region,
        coalesce(sum(order_count), 0)::BIGINT AS order_count,
        coalesce(sum(gross_revenue), 0)::DECIMAL(28,2) AS gross_revenue,
        coalesce(sum(interactions), 0)::BIGINT AS interactions
    FROM lines GROUP BY ALL
)
