SELECT 'consolidated_report' AS table_name, count(*) AS row_count,
       count(DISTINCT response_id) AS responses,
       count(DISTINCT tax_id) FILTER (store_nps IS NOT NULL) AS customers
FROM consolidated_report
UNION ALL
SELECT 'purchase_frequency', count(*), NULL, CAST(coalesce(sum(customer_count), 0) AS BIGINT)
FROM purchase_frequency
