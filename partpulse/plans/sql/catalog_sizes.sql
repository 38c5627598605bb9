-- uses: live_entities
SELECT entity_kind, entity_id, count(DISTINCT mpn) AS total_mpn FROM live_entities GROUP BY ALL
