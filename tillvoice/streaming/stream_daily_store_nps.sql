SELECT store_id, answer_date,
       count(*) FILTER (class_value = 100) AS promoters,
       count(*) FILTER (class_value = 0) AS neutrals,
       count(*) FILTER (class_value = -100) AS detractors,
       count(*) AS responses, avg(class_value) AS nps
FROM live_store_answers
GROUP BY store_id, answer_date
