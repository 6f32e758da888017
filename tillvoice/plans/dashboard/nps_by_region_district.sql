SELECT
    CASE grouping(region_id, district_name) WHEN 0 THEN 'district' WHEN 1 THEN 'region'
                                            ELSE 'total' END AS level,
    region_id, district_name,
    count(*) FILTER (class_value = 100) AS promoters,
    count(*) FILTER (class_value = 0) AS neutrals,
    count(*) FILTER (class_value = -100) AS detractors,
    count(*) AS responses,
    round((promoters - detractors) / nullif(responses, 0) * 100) AS nps,
    CASE WHEN promoters < detractors THEN 'Critical'
         WHEN 2 * (promoters - detractors) > responses THEN 'Excellence'
         WHEN responses > 0 THEN 'Quality' END AS nps_band
FROM rated_responses
LEFT JOIN dim_store USING (store_id)
WHERE reported
GROUP BY ROLLUP (region_id, district_name)
HAVING responses > 0
