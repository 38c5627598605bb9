-- The brand and vendor summaries of the main storefront, with flags and promotions.
-- uses: increase_summary_all_storefronts, best_ranks, last_promotions
SELECT storefront, if(best_rank <= 20, 'Yes', 'No') AS top_20, s.* EXCLUDE (storefront),
    coalesce(last_promo_end, '-') AS last_promo_end
FROM increase_summary_all_storefronts s
LEFT JOIN best_ranks USING (entity_kind, entity_id)
LEFT JOIN last_promotions USING (entity_kind, entity_id)
WHERE storefront = 'cars.example'
