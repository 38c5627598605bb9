-- uses: ranked_names
SELECT revenue_rank, entity_id AS manufacturer_id, source_name AS brand, gross_revenue
FROM ranked_names WHERE entity_kind = 'brand' AND revenue_rank <= 100
