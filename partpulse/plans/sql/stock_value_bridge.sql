WITH steps AS (
    SELECT version_no, lag(version_no) OVER (ORDER BY version_no) AS previous_version
    FROM (SELECT DISTINCT version_no FROM product_versions)
    QUALIFY previous_version IS NOT NULL
), valued AS (
    SELECT DISTINCT version_no AS v, id, manufacturer_id AS brand,
        greatest(total_quantity, 0) AS q, today_cost::DECIMAL(38,2) AS c
    FROM product_versions WHERE total_quantity IS NOT NULL AND today_cost IS NOT NULL
)
SELECT coalesce(n.version_no, o.version_no) AS version_no,
    coalesce(n.previous_version, o.previous_version) AS previous_version,
    coalesce(n.brand, o.brand) AS manufacturer_id,
    coalesce(sum(o.q * o.c), 0) AS opening_value,
    coalesce(sum(n.q * n.c) FILTER (o.id IS NULL), 0) AS added_value,
    coalesce(sum(o.q * o.c) FILTER (n.id IS NULL), 0) AS removed_value,
    coalesce(sum((n.q - o.q) * o.c), 0) AS quantity_effect,
    coalesce(sum((n.c - o.c) * n.q), 0) AS cost_effect,
    coalesce(sum(n.q * n.c), 0) AS closing_value
FROM (FROM steps JOIN valued ON v = version_no) n
FULL JOIN (FROM steps JOIN valued ON v = previous_version) o
    ON n.version_no = o.version_no AND n.id = o.id AND n.brand IS NOT DISTINCT FROM o.brand
GROUP BY 1, 2, 3
