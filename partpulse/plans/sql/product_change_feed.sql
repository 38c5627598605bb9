-- uses: product_states
SELECT coalesce(c.version_no, p.next_version) AS version_no,
    coalesce(c.previous_version, p.version_no) AS previous_version, coalesce(c.id, p.id) AS id,
    CASE WHEN p.id IS NULL THEN 'insert' WHEN c.id IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    list_filter([
        if(c.manufacturer_id IS DISTINCT FROM p.manufacturer_id, 'manufacturer_id', NULL),
        if(c.mpn IS DISTINCT FROM p.mpn, 'mpn', NULL),
        if(c.ptype_id IS DISTINCT FROM p.ptype_id, 'ptype_id', NULL),
        if(c.ptype_group_id IS DISTINCT FROM p.ptype_group_id, 'ptype_group_id', NULL),
        if(c.original_vendor_id IS DISTINCT FROM p.original_vendor_id, 'original_vendor_id', NULL),
        if(c.original_price IS DISTINCT FROM p.original_price, 'original_price', NULL),
        if(c.original_cost IS DISTINCT FROM p.original_cost, 'original_cost', NULL),
        if(c.today_vendor_id IS DISTINCT FROM p.today_vendor_id, 'today_vendor_id', NULL),
        if(c.total_quantity IS DISTINCT FROM p.total_quantity, 'total_quantity', NULL),
        if(c.today_cost IS DISTINCT FROM p.today_cost, 'today_cost', NULL),
        if(c.today_price IS DISTINCT FROM p.today_price, 'today_price', NULL),
        if(c.forsale IS DISTINCT FROM p.forsale, 'forsale', NULL)
    ], lambda name: name IS NOT NULL AND c.id = p.id) AS changed_columns,
    c.total_quantity AS current_quantity, p.total_quantity AS previous_quantity,
    c.today_cost AS current_cost, p.today_cost AS previous_cost,
    c.today_price AS current_price, p.today_price AS previous_price
FROM (FROM product_states WHERE previous_version IS NOT NULL) c
FULL JOIN (FROM product_states WHERE next_version IS NOT NULL) p
    ON p.id = c.id AND p.version_no = c.previous_version
WHERE change_type <> 'update' OR len(changed_columns) > 0
