-- uses: increase_summaries
SELECT entity_kind, entity_id, unnest(range(1, 11))::INT AS column_no,
    unnest([
        'Domain', 'Top 20 ' || kind, kind || ' ID', kind || ' Name', 'Total MPNs',
        'Cost ↑ >5%', 'Cost ↑ >5% (%)', 'Price ↑ >5%', 'Price ↑ >5% (%)', 'End Last Promo'
    ]) AS heading,
    unnest([
        storefront, top_20, entity_id::TEXT, coalesce(entity_name, ''), total_mpn::TEXT,
        cost_up_count::TEXT, printf('%.2f%%', cost_up_share),
        price_up_count::TEXT, printf('%.2f%%', price_up_share), last_promo_end
    ]) AS cell_text,
    unnest([
        NULL, if(top_20 = 'Yes', 'green', NULL), NULL, NULL, NULL,
        NULL, if(cost_up_share > 4.99, 'red', NULL),
        NULL, if(price_up_share > 4.99, 'red', NULL), NULL
    ]) AS colour
FROM (SELECT *, if(entity_kind = 'brand', 'Brand', 'Vendor') AS kind FROM increase_summaries)
