SELECT batch_month, id AS response_id, any_value(change) AS change, ref_date, classification
FROM (
    SELECT month_ended AS batch_month, 'insert' AS change, * FROM month_end_responses
    UNION ALL
    SELECT CAST(month_ended + INTERVAL 1 MONTH AS DATE), 'delete', * FROM month_end_responses
)
WHERE batch_month >= DATE '2026-10-01'
  AND batch_month IN (SELECT CAST(date_trunc('month', answer_date) AS DATE) FROM store_answers)
GROUP BY batch_month, id, ref_date, classification
HAVING count(*) = 1
