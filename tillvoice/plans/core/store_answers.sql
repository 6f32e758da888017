-- The store answers with their report date, their timeliness and their rank per order and reason.
SELECT
    *,
    CASE WHEN answer_date < DATE '2026-06-19' THEN answer_date
         ELSE CAST(order_created_at AS DATE) END AS ref_date,
    coalesce(answer_date < DATE '2026-06-19'
             OR answer_date - CAST(date_trunc('month', order_created_at) AS DATE) <= 37,
             false) AS timely,
    row_number() OVER same_question AS recency,
    first_value(id) OVER same_question AS latest_id
FROM survey_rows
WHERE store_journey AND classification IS NOT NULL AND NOT placeholder
WINDOW same_question AS (
    PARTITION BY external_id, coalesce(reason, 'no_reason')
    ORDER BY survey_answered_at DESC NULLS LAST, id DESC
)
