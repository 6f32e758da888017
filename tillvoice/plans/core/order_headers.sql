SELECT order_id, min(order_date) AS ordered_at, count(DISTINCT order_date) AS distinct_times,
       count(*) AS line_count, CAST(sum(line_value) AS DOUBLE) AS total,
       min(nullif(l.tax_id, '')) AS tax_id, count(DISTINCT nullif(l.tax_id, '')) AS distinct_buyers
FROM keyed_lines l
WHERE order_id IS NOT NULL
GROUP BY order_id
