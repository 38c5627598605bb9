-- uses: ranked_names
SELECT revenue_rank, entity_id AS vendor_id, source_name AS vendor, gross_revenue
FROM ranked_names WHERE entity_kind = 'vendor' AND revenue_rank <= 100
