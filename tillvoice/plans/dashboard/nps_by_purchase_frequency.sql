SELECT CASE WHEN customer_tax_id IS NULL THEN NULL WHEN order_count > 6 THEN '7x or more'
            WHEN order_count > 3 THEN '4-6x' WHEN order_count > 1 THEN '2-3x'
            WHEN order_count > 0 THEN '1x' ELSE '0x' END AS frequency_band,
       count(DISTINCT customer_tax_id) AS customers,
       count(*) FILTER (class_value = 100) AS promoters,
       count(*) FILTER (class_value = 0) AS neutrals,
       count(*) FILTER (class_value = -100) AS detractors,
       count(*) AS responses, round((promoters - detractors) / responses * 100) AS nps,
       CASE WHEN avg(class_value) < 0 THEN 'Critical' WHEN avg(class_value) > 50
            THEN 'Excellence' ELSE 'Quality' END AS nps_band
FROM rated_responses
LEFT JOIN customer_spend_12m ON tax_id = customer_tax_id
WHERE reported
GROUP BY frequency_band
