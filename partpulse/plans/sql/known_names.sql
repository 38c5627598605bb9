-- Every spelling under which the books know a brand or vendor id.
SELECT DISTINCT * FROM (
    SELECT entity_kind, entity_id, entity_name AS source_name
    FROM catalog_names WHERE entity_kind = 'brand'
    UNION ALL
    SELECT entity_kind, entity_id, unnest(source_names)
    FROM catalog_names WHERE entity_kind = 'vendor'
)
WHERE source_name IS NOT NULL
