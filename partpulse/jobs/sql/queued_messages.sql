-- The messages of all three reports, without their bodies.
-- uses: price_alert_job, catalog_alert_job, contact_center_job, recipient_lists
WITH lines AS (
    SELECT 'price_alert_job' AS report, 'PRICING' AS audience, subject,
        'Price_Cost_Changes_' AS workbook, ['Brands by MPN', 'Vendors by MPN'] AS sheets
    FROM price_alert_job
    UNION ALL
    SELECT 'catalog_alert_job', 'CATALOG', subject,
        'Update_Top_brands_and_vendors_by_product_table_',
        [
            'Top brands by MPN', 'Top Vendors by MPN',
            'Top brands AVG change', 'Top Vendors AVG change'
        ]
    FROM catalog_alert_job
    UNION ALL
    SELECT 'contact_center_job', audience, subject, NULL, [] FROM contact_center_job
)
SELECT report, audience, subject,
    coalesce(to_addresses, []) AS to_addresses, coalesce(cc_addresses, []) AS cc_addresses,
    count(*) AS report_rows, workbook || '03-17-2026 14:30:00' AS attachment_name, sheets
FROM lines LEFT JOIN recipient_lists USING (audience)
GROUP BY ALL
