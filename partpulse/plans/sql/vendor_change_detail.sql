-- uses: changed_parts, vendor_change_summary
SELECT DISTINCT today_vendor_id, top_100, c.vendor_name, c.* EXCLUDE (today_vendor_id, vendor_name)
FROM changed_parts c JOIN vendor_change_summary USING (today_vendor_id)
