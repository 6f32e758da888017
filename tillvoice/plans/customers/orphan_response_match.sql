SELECT id AS response_id, external_id, customer_tax_id, count(p.order_id) AS candidates,
       last(p.order_id ORDER BY p.ordered_at, p.order_id) AS order_id,
       max(p.ordered_at) AS ordered_at
FROM survey_rows
ANTI JOIN order_lines l ON l.order_id = external_id
LEFT JOIN customer_purchases p
    ON tax_id = customer_tax_id
   AND p.ordered_at BETWEEN survey_answered_at - INTERVAL 720 HOUR AND survey_answered_at
GROUP BY id, external_id, customer_tax_id
