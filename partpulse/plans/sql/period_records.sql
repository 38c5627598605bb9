-- Each record once per report period that it falls in.
-- uses: activity_records, time_ranges
SELECT range_name AS period_name, a.*
FROM activity_records a JOIN time_ranges ON ts >= since AND ts < until
WHERE range_name IN ('day', 'month', 'year')
