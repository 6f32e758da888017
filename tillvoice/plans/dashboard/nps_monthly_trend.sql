SELECT *, round(sum(promoters - detractors) OVER so_far / nullif(sum(responses) OVER so_far, 0)
                * 100) AS ytd_nps
FROM (
    SELECT
        month,
        count(response_id) FILTER (class_value = 100) AS promoters,
        count(response_id) FILTER (class_value = 0) AS neutrals,
        count(response_id) FILTER (class_value = -100) AS detractors,
        count(response_id) AS responses,
        round((promoters - detractors) / nullif(responses, 0) * 100) AS nps,
        CASE WHEN promoters < detractors THEN 'Critical'
             WHEN 2 * (promoters - detractors) > responses THEN 'Excellence'
             WHEN responses > 0 THEN 'Quality' END AS nps_band
    FROM (SELECT CAST(DATE '2025-01-01' + to_months(range) AS DATE) AS month FROM range(24))
    LEFT JOIN rated_responses USING (month)
    GROUP BY month
)
WINDOW so_far AS (PARTITION BY year(month) ORDER BY month)
