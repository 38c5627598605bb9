-- uses: widespread_changes
SELECT storefront, entity_id AS ptype_group_id, entity_name AS category, matched_mpn,
    COLUMNS('_share$')
FROM widespread_changes WHERE scheduled AND entity_kind = 'category'
