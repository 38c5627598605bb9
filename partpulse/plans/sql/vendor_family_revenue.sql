-- uses: known_names, sale_lines
WITH RECURSIVE spelled AS (FROM known_names WHERE entity_kind = 'vendor'),
reach AS (
    SELECT entity_id AS vendor_id, entity_id AS other
    FROM catalog_names WHERE entity_kind = 'vendor'
    UNION
    SELECT vendor_id, b.entity_id
    FROM reach JOIN spelled a ON a.entity_id = other JOIN spelled b USING (source_name)
), members AS (
    SELECT vendor_id, min(other) AS family_id, count(*) AS family_size FROM reach GROUP BY ALL
), earned AS (
    SELECT family_id, sum(gross_revenue) AS revenue
    FROM (SELECT DISTINCT family_id, source_name FROM members JOIN spelled ON entity_id = vendor_id)
    JOIN sale_lines ON vendor = source_name AND order_date >= DATE '2026-02-15'
    GROUP BY ALL
)
SELECT vendor_id, family_id, family_size, coalesce(revenue, 0)::DECIMAL(28,2) AS family_revenue,
    dense_rank() OVER (ORDER BY family_revenue DESC, family_id) AS family_rank
FROM members LEFT JOIN earned USING (family_id)
