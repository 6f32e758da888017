SELECT *, 100 * responses / sum(responses) OVER (PARTITION BY month, classification) AS share_pct
FROM (
    SELECT CAST(date_trunc('month', ref_date) AS DATE) AS month, classification, match_step,
           count(DISTINCT response_id) AS responses, count(*) AS reason_rows,
           responses - count(DISTINCT response_id) FILTER (reason_group IS NOT NULL)
               AS without_group
    FROM clean_responses
    JOIN standard_reasons USING (response_id, classification)
    GROUP BY month, classification, match_step
)
