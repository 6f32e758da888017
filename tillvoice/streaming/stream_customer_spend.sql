SELECT tax_id, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS line_count,
       CAST(sum(line_value) AS DOUBLE) AS spending, count(DISTINCT order_id) AS order_count,
       max(order_date) AS last_order_at
FROM keyed_lines
WHERE tax_id IS NOT NULL AND order_date IS NOT NULL AND line_value IS NOT NULL
GROUP BY tax_id, month
