-- What each tax id bought in each order.
SELECT tax_id, order_id, min(order_date) AS ordered_at, coalesce(sum(line_value), 0) AS total
FROM keyed_lines
WHERE tax_id IS NOT NULL AND order_id IS NOT NULL
GROUP BY ALL
