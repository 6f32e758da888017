SELECT id AS response_id, classification, answer_date,
       CAST(order_created_at AS DATE) AS order_date,
       CASE WHEN answer_date < DATE '2026-06-19' THEN 'answer' ELSE 'order' END AS date_basis,
       ref_date, CAST(year(ref_date) AS INTEGER) AS ref_year,
       CAST(month(ref_date) AS INTEGER) AS ref_month,
       CASE WHEN date_basis = 'order' THEN CAST(date_trunc('month', order_date) AS DATE) + 37 END
           AS last_accepted_day,
       timely AS counted
FROM store_answers
WHERE recency = 1
