-- DuckDB measures edit distance in bytes, so each pair is first respelt in one-byte characters.
-- uses: named_sales, known_names
WITH unmapped AS (
    SELECT entity_kind, source_name, count(*) AS line_count,
        sum(gross_revenue)::DECIMAL(28,2) AS gross_revenue
    FROM named_sales ANTI JOIN known_names USING (entity_kind, source_name)
    WHERE source_name IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT u.entity_kind, u.source_name, k.entity_id,
        lower(trim(u.source_name, ' ')) AS a, lower(trim(k.source_name, ' ')) AS b,
        array_to_string(list_distinct(regexp_extract_all(a || b, '[^\x00-\x7f]')), '') AS wide,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS spare
    FROM unmapped u JOIN known_names k USING (entity_kind)
    WHERE abs(length(a) - length(b)) <= 2 AND levenshtein(a, b) <= 8
), best AS (
    SELECT entity_kind, source_name, entity_id AS suggested_id,
        levenshtein(translate(a, concat(wide), spare), translate(b, concat(wide), spare))::INT
            AS edit_distance
    FROM pairs WHERE edit_distance <= 2
    QUALIFY row_number() OVER (
        PARTITION BY entity_kind, source_name ORDER BY edit_distance, entity_id
    ) = 1
)
SELECT * FROM unmapped LEFT JOIN best USING (entity_kind, source_name)
