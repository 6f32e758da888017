SELECT DISTINCT o.order_id, o.order_date AS order_datetime, o.tax_id,
       CAST(a.customer_id AS VARCHAR) AS customer_id
FROM keyed_lines o
LEFT JOIN (SELECT DISTINCT tax_id, customer_id FROM keyed_lines) a ON a.tax_id = o.tax_id
