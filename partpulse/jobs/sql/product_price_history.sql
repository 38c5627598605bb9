-- uses: product_states
WITH runs AS (
    SELECT id, today_vendor_id, today_cost, today_price,
        min(place) AS opening, max(place) AS closing
    FROM (
        SELECT *, place - row_number() OVER (
            PARTITION BY id, today_vendor_id, today_cost, today_price ORDER BY place
        ) AS run
        FROM product_states
    )
    GROUP BY id, today_vendor_id, today_cost, today_price, run
)
SELECT id, f.version_no AS from_version, t.version_no AS to_version,
    f.committed AS valid_from, t.committed AS valid_to, today_vendor_id, today_cost, today_price
FROM runs
JOIN version_steps f ON f.place = opening
LEFT JOIN version_steps t ON t.place = closing + 1
