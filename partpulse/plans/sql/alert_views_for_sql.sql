-- uses: increase_summaries, change_summaries, best_ranks, price_changes, inventory_changes
WITH alerted AS (
    SELECT entity_kind AS kind, entity_id AS alerted_id, any_value(entity_name) AS entity_name,
        if(count(*) = 2, 'both', any_value(alert)) AS alerted_by,
        max(price_up_share) AS price_up_share, max(out_of_stock_share) AS out_of_stock_share
    FROM (
        SELECT *, 'price' AS alert FROM increase_summaries
        UNION ALL BY NAME
        SELECT *, 'catalog' AS alert FROM change_summaries WHERE entity_kind != 'category'
    )
    GROUP BY ALL
)
SELECT kind AS entity_kind, alerted_id AS entity_id, * EXCLUDE (kind, alerted_id),
    (
        SELECT b.best_rank FROM best_ranks b
        WHERE b.entity_kind = kind AND b.entity_id = alerted_id AND b.best_rank <= 100
    ) AS best_rank,
    (
        SELECT count(*) FROM price_changes
        WHERE if(kind = 'brand', manufacturer_id, today_vendor_id) = alerted_id
            AND (cost_pct > 5 OR price_pct > 5)
    ) AS risen_rows,
    (
        SELECT count(*) FROM inventory_changes
        WHERE if(kind = 'brand', manufacturer_id, today_vendor_id) = alerted_id
            AND out_of_stock_mark = 1
    ) AS sold_out_rows
FROM alerted
