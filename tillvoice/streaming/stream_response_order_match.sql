SELECT DISTINCT id AS response_id, order_date, order_id, survey_answered_at, classification,
       (epoch_us(survey_answered_at) - epoch_us(order_date)) // 1000000 AS delay_seconds
FROM survey_responses
JOIN order_lines ON order_id = external_id
WHERE survey_answered_at BETWEEN order_date AND order_date + INTERVAL 912 HOUR
