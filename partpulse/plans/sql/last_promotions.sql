-- uses: live_entities
SELECT entity_kind, entity_id, max(end_date) AT TIME ZONE 'UTC' AS last_end_ts,
    coalesce(strftime(nullif(last_end_ts, TIMESTAMP '1970-01-01 00:00:02'), '%Y-%m-%d'), '-')
        AS last_promo_end
FROM live_entities LEFT JOIN promotions ON product_id = id
GROUP BY entity_kind, entity_id
