-- The best place of each brand and vendor id in the sales ranking.
-- uses: ranked_names
SELECT entity_kind, entity_id, min(revenue_rank) AS best_rank FROM ranked_names GROUP BY ALL
