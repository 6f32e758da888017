SELECT id AS response_id, customer_tax_id, answer_date, count(order_id) AS order_count,
       CAST(coalesce(sum(total), 0) AS DOUBLE) AS spending,
       spending / nullif(order_count, 0) AS avg_ticket,
       CAST(answer_date - CAST(max(ordered_at) AS DATE) AS INTEGER) AS days_since_last_order
FROM survey_rows
LEFT JOIN customer_purchases
    ON tax_id = customer_tax_id
   AND CAST(ordered_at AS DATE) BETWEEN answer_date - 365 AND answer_date - 1
WHERE customer_ref IS NOT NULL AND answer_date IS NOT NULL
GROUP BY id, customer_tax_id, answer_date
