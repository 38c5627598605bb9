WITH marked AS (
    SELECT DISTINCT * REPLACE (nullif(today_cost, 0) AS today_cost, nullif(today_price, 0) AS today_price)
    FROM product_versions
)
SELECT * REPLACE (
        last_value(total_quantity IGNORE NULLS) OVER so_far AS total_quantity,
        last_value(today_cost IGNORE NULLS) OVER so_far AS today_cost,
        last_value(today_price IGNORE NULLS) OVER so_far AS today_price
    ),
    if(total_quantity IS NULL, ['total_quantity'], [])
        || if(today_cost IS NULL, ['today_cost'], [])
        || if(today_price IS NULL, ['today_price'], []) AS faulty_columns,
    nullif(least(
        max(version_no) FILTER (total_quantity IS NOT NULL) OVER so_far,
        max(version_no) FILTER (today_cost IS NOT NULL) OVER so_far,
        max(version_no) FILTER (today_price IS NOT NULL) OVER so_far
    ), version_no) AS oldest_source_version
FROM marked WINDOW so_far AS (PARTITION BY id ORDER BY version_no)
