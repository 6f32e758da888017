SELECT tax_id, CAST(sum(line_value) AS DOUBLE) AS spending, count(DISTINCT order_id) AS order_count,
       spending / nullif(order_count, 0) AS avg_ticket
FROM keyed_lines
WHERE line_value IS NOT NULL AND order_date >= DATE '2025-12-31'
GROUP BY tax_id
