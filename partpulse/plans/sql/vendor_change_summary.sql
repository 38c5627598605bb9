-- uses: change_summaries
SELECT row_number() OVER (ORDER BY top_100 DESC, entity_id) AS row_no,
    * EXCLUDE (entity_kind) RENAME (entity_id AS today_vendor_id, entity_name AS vendor_name)
FROM change_summaries WHERE entity_kind = 'vendor'
