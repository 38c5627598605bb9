WITH kept AS (
    SELECT audience, email, lower(recipient_type) AS kind FROM recipients
    WHERE activ = 'Y' AND email IS NOT NULL AND kind IN ('to', 'cc')
)
SELECT audience,
    coalesce(list(email ORDER BY email) FILTER (kind = 'to'), []) AS to_addresses,
    coalesce(list(email ORDER BY email) FILTER (kind = 'cc'), []) AS cc_addresses
FROM kept GROUP BY ROLLUP (audience)
HAVING audience IS NOT NULL OR grouping(audience) = 1
