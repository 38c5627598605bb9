-- uses: widespread_changes
SELECT * EXCLUDE (scheduled, storefront, entity_name)
FROM widespread_changes WHERE NOT scheduled AND entity_kind <> 'category'
