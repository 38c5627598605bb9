-- uses: change_summaries
SELECT row_number() OVER (ORDER BY top_100 DESC, entity_id) AS row_no,
    * EXCLUDE (entity_kind) RENAME (entity_id AS manufacturer_id, entity_name AS brand)
FROM change_summaries WHERE entity_kind = 'brand'
