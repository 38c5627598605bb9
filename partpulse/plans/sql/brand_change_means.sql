-- uses: brand_change_summary, mean_changes
SELECT row_no, manufacturer_id, top_100, brand, COLUMNS('^mean_')
FROM brand_change_summary JOIN mean_changes ON entity_kind = 'brand' AND entity_id = manufacturer_id
