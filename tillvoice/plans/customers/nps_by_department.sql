SELECT dimension, label,
       count(*) FILTER (class_value = 100) AS promoters,
       count(*) FILTER (class_value = 0) AS neutrals,
       count(*) FILTER (class_value = -100) AS detractors,
       count(*) AS responses, avg(class_value) AS nps
FROM (
    SELECT DISTINCT response_id, class_value, unnest(['department', 'payment_type']) AS dimension,
           unnest([department, payment_type]) AS label
    FROM rated_responses
    JOIN order_lines ON order_id = external_id
)
GROUP BY dimension, label
