SELECT
    month,
    count(early.id) AS first_responses,
    count(today.response_id) AS final_responses,
    count(*) FILTER (early.id IS NULL) AS added,
    count(*) FILTER (today.response_id IS NULL) AS withdrawn,
    avg(early.class_value) AS first_nps,
    avg(today.class_value) AS final_nps
FROM (
    SELECT month_ended AS month, id, id AS response_id, class_value
    FROM month_end_responses
    WHERE date_trunc('month', ref_date) = month_ended AND class_value IS NOT NULL
) early
FULL JOIN rated_responses today USING (month, response_id)
WHERE year(month) IN (2025, 2026)
GROUP BY month
