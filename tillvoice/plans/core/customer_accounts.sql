SELECT tax_id, customer_id, count(*) AS line_count, min(order_date) AS first_used_at,
       max(order_date) AS last_used_at
FROM keyed_lines
GROUP BY tax_id, customer_id
