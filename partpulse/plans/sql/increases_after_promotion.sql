-- uses: price_changes, lookback_baseline
WITH ended AS (
    SELECT DISTINCT product_id
    FROM lookback_baseline k
    JOIN table_commits c ON c.source_table = k.source_table AND c.version_no = current_version
    JOIN table_commits b ON b.source_table = k.source_table AND b.version_no = baseline_version
    JOIN promotions ON start_date <= b.commit_ts AND end_date >= b.commit_ts
        AND end_date < c.commit_ts
    WHERE k.source_table = 'product'
)
SELECT manufacturer_id, brand, count(*) AS price_up_count, count(product_id) AS after_promo_count,
    {100 * after_promo_count / price_up_count}::DOUBLE AS after_promo_share
FROM (SELECT DISTINCT * FROM price_changes WHERE price_pct > 5)
LEFT JOIN ended ON product_id = id
GROUP BY manufacturer_id, brand
