SELECT *, nps - lag(nps) OVER (PARTITION BY region_id ORDER BY month) AS nps_change
FROM (
    SELECT region_id, month, count(DISTINCT store_id) AS stores,
           count(*) FILTER (class_value = 100) AS promoters,
           count(*) FILTER (class_value = 0) AS neutrals,
           count(*) FILTER (class_value = -100) AS detractors,
           count(*) AS responses, round((promoters - detractors) / responses * 100) AS nps,
           CASE WHEN avg(class_value) < 0 THEN 'Critical' WHEN avg(class_value) > 50
                THEN 'Excellence' ELSE 'Quality' END AS nps_band
    FROM rated_responses
    LEFT JOIN dim_store USING (store_id)
    WHERE reported
    GROUP BY region_id, month
)
