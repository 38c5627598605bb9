-- The scheduled brand and vendor summaries, with flags and catalogue sizes.
-- uses: widespread_changes, best_ranks, catalog_sizes
SELECT storefront, if(best_rank <= 100, 'Yes', 'No') AS top_100,
    entity_kind, entity_id, entity_name, total_mpn, matched_mpn, COLUMNS('_share$')
FROM widespread_changes
LEFT JOIN best_ranks USING (entity_kind, entity_id)
LEFT JOIN catalog_sizes USING (entity_kind, entity_id)
WHERE scheduled AND entity_kind <> 'category'
