SELECT d.store_id, d.ref_date, count(*) FILTER (r.ref_date = d.ref_date) AS day_responses,
       count(*) AS responses, count(*) FILTER (class_value = 100) AS promoters,
       count(*) FILTER (class_value = -100) AS detractors, avg(class_value) AS nps
FROM (SELECT DISTINCT store_id, ref_date FROM rated_responses) d
JOIN rated_responses r
    ON r.store_id = d.store_id AND r.ref_date BETWEEN d.ref_date - 89 AND d.ref_date
GROUP BY d.store_id, d.ref_date
