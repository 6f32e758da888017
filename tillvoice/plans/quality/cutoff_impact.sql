SELECT
    order_month,
    count(*) FILTER (timely) AS accepted,
    count(*) FILTER (NOT timely) AS late,
    count(*) FILTER (timely AND answer_date > order_month + INTERVAL 1 MONTH + INTERVAL 6 DAY)
        AS accepted_after_day_7,
    count(*) FILTER (NOT timely AND displaced_timely) AS valid_answers_lost,
    avg(class_value) FILTER (timely) AS accepted_nps,
    avg(class_value) FILTER (NOT timely) AS late_nps
FROM (
    SELECT *, CAST(date_trunc('month', order_created_at) AS DATE) AS order_month,
           id IN (SELECT latest_id FROM store_answers WHERE recency > 1 AND timely)
               AS displaced_timely
    FROM store_answers
    WHERE recency = 1 AND answer_date >= DATE '2026-06-19' AND order_created_at IS NOT NULL
)
GROUP BY order_month
