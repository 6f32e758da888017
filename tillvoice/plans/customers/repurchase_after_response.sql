SELECT month, classification, count(*) AS responses, count(*) FILTER (wait <= 90) AS returned,
       100 * returned / responses AS returned_pct, avg(wait) FILTER (wait <= 90) AS mean_wait_days
FROM (
    SELECT month, classification, CAST(min(ordered_at) AS DATE) - answer_date AS wait
    FROM customer_answers
    LEFT JOIN customer_purchases
        ON tax_id = customer_tax_id AND ordered_at > survey_answered_at
       AND order_id IS DISTINCT FROM external_id
    WHERE answer_date < DATE '2026-10-03'
    GROUP BY id, month, classification, answer_date
)
GROUP BY month, classification
