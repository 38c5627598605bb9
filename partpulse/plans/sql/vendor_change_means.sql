-- uses: vendor_change_summary, mean_changes
SELECT row_no, today_vendor_id, top_100, vendor_name, COLUMNS('^mean_')
FROM vendor_change_summary
JOIN mean_changes ON entity_kind = 'vendor' AND entity_id = today_vendor_id
