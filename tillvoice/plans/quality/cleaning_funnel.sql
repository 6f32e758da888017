SELECT month, outcome, count(*) AS responses, avg(class_value) AS nps,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY month) AS share_pct
FROM (
    SELECT CAST(date_trunc('month', answer_date) AS DATE) AS month,
           coalesce(drop_reason, 'kept') AS outcome, class_value
    FROM survey_rows
    LEFT JOIN response_quarantine ON response_id = id
)
GROUP BY month, outcome
