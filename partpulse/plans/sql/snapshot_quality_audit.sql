WITH products AS (
    SELECT *, coalesce(forsale <> 'no', false) AS on_sale, count(*) AS copies,
        manufacturer_id IS NULL OR mpn IS NULL
            OR today_vendor_id IS NULL OR original_vendor_id IS NULL AS keyless
    FROM product_versions GROUP BY ALL
), checked AS (
    SELECT *,
        count(*) OVER (
            PARTITION BY version_no, on_sale, manufacturer_id, mpn, today_vendor_id,
                original_vendor_id
        ) AS holders,
        manufacturer_id IN (SELECT entity_id FROM catalog_names WHERE entity_kind = 'brand')
            OR manufacturer_id IS NULL AS brand_ok,
        today_vendor_id IN (SELECT entity_id FROM catalog_names WHERE entity_kind = 'vendor')
            OR today_vendor_id IS NULL AS vendor_ok
    FROM products
)
SELECT version_no, sum(copies)::BIGINT AS stored_rows,
    (sum(copies) - count(DISTINCT id))::BIGINT AS repeated_rows,
    count(*) FILTER (on_sale) AS for_sale,
    count(*) FILTER (on_sale AND keyless) AS null_key,
    count(*) FILTER (on_sale AND NOT keyless AND holders > 1) AS shared_key,
    count(*) FILTER (on_sale AND coalesce(today_cost, 0) = 0) AS no_cost,
    count(*) FILTER (on_sale AND coalesce(today_price, 0) = 0) AS no_price,
    count(*) FILTER (on_sale AND NOT brand_ok) AS unknown_brand,
    count(*) FILTER (on_sale AND NOT vendor_ok) AS unknown_vendor
FROM checked GROUP BY version_no
