SELECT
    ['gender_age', 'gender', 'age', 'total'][grouping(customer_gender, age_band) + 1] AS level,
    customer_gender, age_band,
    count(DISTINCT response_id) FILTER (class_value = 100) AS promoters,
    count(DISTINCT response_id) FILTER (class_value = 0) AS neutrals,
    count(DISTINCT response_id) FILTER (class_value = -100) AS detractors,
    count(DISTINCT response_id) AS responses,
    round((promoters - detractors) / nullif(responses, 0) * 100) AS nps,
    CASE WHEN promoters < detractors THEN 'Critical'
         WHEN 2 * (promoters - detractors) > responses THEN 'Excellence'
         WHEN responses > 0 THEN 'Quality' END AS nps_band
FROM rated_responses
JOIN response_demographics USING (response_id)
WHERE reported
GROUP BY CUBE (customer_gender, age_band)
HAVING responses > 0
