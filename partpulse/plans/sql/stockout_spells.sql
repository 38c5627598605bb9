-- uses: product_states
WITH out_of_stock AS (FROM product_states WHERE total_quantity = 0 AND forsale <> 'no'),
starts AS (FROM out_of_stock a ANTI JOIN out_of_stock b ON a.id = b.id AND b.place = a.place - 1),
ends AS (FROM out_of_stock a ANTI JOIN out_of_stock b ON a.id = b.id AND b.place = a.place + 1)
SELECT s.id, s.version_no AS from_version, e.next_version AS to_version,
    s.manufacturer_id, s.today_vendor_id, e.place - s.place + 1 AS version_count,
    CASE
        WHEN e.next_version IS NULL THEN 'open'
        WHEN n.forsale <> 'no' AND n.total_quantity > 0 THEN 'restocked'
        ELSE 'other'
    END AS ending,
    (floor(epoch(v.committed)) - floor(epoch(s.committed)))::BIGINT AS out_seconds
FROM starts s
ASOF JOIN ends e ON e.id = s.id AND s.place <= e.place
LEFT JOIN version_steps v ON v.version_no = e.next_version
LEFT JOIN product_states n ON n.id = s.id AND n.version_no = e.next_version
