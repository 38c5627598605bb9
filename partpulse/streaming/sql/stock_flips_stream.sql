WITH states AS (SELECT DISTINCT * FROM product_versions)
SELECT c.id, c.version_no, p.version_no AS previous_version,
    if(c.total_quantity = 0, 'out_of_stock', 'in_stock') AS flip,
    c.manufacturer_id, c.mpn, c.today_vendor_id,
    c.total_quantity AS current_quantity, p.total_quantity AS previous_quantity
FROM states c ASOF JOIN states p ON p.id = c.id AND c.version_no > p.version_no
WHERE coalesce(c.forsale <> 'no' AND p.forsale <> 'no', false)
    AND (c.total_quantity = 0) <> (p.total_quantity = 0)
