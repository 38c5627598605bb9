-- uses: ranked_names
SELECT entity_kind, revenue_rank, entity_id, source_name, gross_revenue
FROM ranked_names WHERE revenue_rank <= 100
