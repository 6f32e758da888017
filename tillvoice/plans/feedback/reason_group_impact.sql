SELECT month, reason_group, count(*) AS responses,
       100 * sum(if(class_value = 100, weight, 0)) / month_size AS promoter_points,
       100 * sum(if(class_value = -100, weight, 0)) / month_size AS detractor_points
FROM (
    SELECT *, 1 / count(*) OVER (PARTITION BY response_id) AS weight,
           count(DISTINCT response_id) OVER (PARTITION BY month) AS month_size
    FROM (SELECT DISTINCT response_id, month, class_value, reason_group FROM rated_reasons)
)
GROUP BY month, reason_group, month_size
