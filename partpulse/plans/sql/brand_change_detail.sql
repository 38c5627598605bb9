-- uses: changed_parts, brand_change_summary
SELECT DISTINCT manufacturer_id, top_100, c.* EXCLUDE (manufacturer_id)
FROM changed_parts c JOIN brand_change_summary USING (manufacturer_id)
