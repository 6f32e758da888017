SELECT c.tax_id, c.classification, coalesce(s.order_count, 0) AS order_count,
       CASE WHEN s.order_count = 1 THEN '1x' WHEN s.order_count IN (2, 3) THEN '2-3x'
            WHEN s.order_count IN (4, 5, 6) THEN '4-6x' ELSE '7x or more' END AS frequency_band
FROM (
    SELECT tax_id, arg_max(classification, (date_modified, response_id)) AS classification
    FROM consolidated_report
    WHERE tax_id IS NOT NULL AND store_nps IS NOT NULL
    GROUP BY tax_id
) c
LEFT JOIN customer_spend_12m s ON s.tax_id = c.tax_id
