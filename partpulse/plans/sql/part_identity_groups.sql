WITH RECURSIVE parts AS (
    SELECT DISTINCT id, manufacturer_id, mpn FROM product_versions WHERE mpn <> ''
), reach AS (
    SELECT DISTINCT id, id AS other FROM product_versions
    UNION
    SELECT reach.id, b.id
    FROM reach JOIN parts a ON a.id = other JOIN parts b USING (manufacturer_id, mpn)
)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY id
