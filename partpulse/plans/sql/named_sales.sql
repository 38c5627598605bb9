-- Each sale once under its brand name and once under its vendor name.
-- uses: sale_lines
SELECT order_date, 'brand' AS entity_kind, brand AS source_name, gross_revenue FROM sale_lines
UNION ALL
SELECT order_date, 'vendor', vendor, gross_revenue FROM sale_lines
