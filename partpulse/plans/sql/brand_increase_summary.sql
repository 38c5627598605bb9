-- uses: increase_summaries
SELECT * EXCLUDE (entity_kind) RENAME (entity_id AS manufacturer_id, entity_name AS brand)
FROM increase_summaries WHERE entity_kind = 'brand'
