-- The brands with a compared part on the main storefront.
-- uses: increase_counts, best_ranks
SELECT entity_id AS manufacturer_id, if(best_rank <= 20, 'Yes', 'No') AS top_20
FROM increase_counts LEFT JOIN best_ranks USING (entity_kind, entity_id)
WHERE recency = 1 AND lookback_hours = 24 AND storefront = 'cars.example' AND entity_kind = 'brand'
