-- uses: change_summaries
SELECT entity_kind, entity_id, unnest(range(1, 13))::INT AS column_no,
    unnest([
        'Domain', 'Top 100 ' || kind, kind || ' ID', kind || ' Name', 'Total MPNs', 'Matched MPNs',
        'Back in Stock', 'Out of Stock', 'Cost Changed', 'Price Changed',
        'Shipping Cost Changed', 'Shipping Price Changed'
    ]) AS heading,
    unnest(
        [storefront, top_100, entity_id::TEXT, concat(entity_name), concat(total_mpn)]
        || [matched_mpn::TEXT] || [s::TEXT || '%' FOR s IN shares]
    ) AS cell_text,
    unnest(
        [NULL, if(top_100 = 'Yes', 'green', NULL), NULL, NULL, NULL, NULL]
        || [if(s > 4.99, 'red', NULL) FOR s IN shares]
    ) AS colour
FROM (
    SELECT *, if(entity_kind = 'brand', 'Brand', 'Vendor') AS kind, [*COLUMNS('_share$')] AS shares
    FROM change_summaries
)
