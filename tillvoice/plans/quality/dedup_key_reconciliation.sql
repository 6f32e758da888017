WITH figures AS (
    SELECT dedup_key, CAST(date_trunc('month', ref_date) AS DATE) AS month, count(*) AS responses,
           avg(class_value) AS nps
    FROM (
        SELECT 'id' AS dedup_key, * FROM store_answers
        UNION ALL
        SELECT 'order_reason', * FROM store_answers WHERE recency = 1
        UNION ALL
        SELECT 'order', * FROM store_answers
        QUALIFY 1 = row_number() OVER (
            PARTITION BY external_id ORDER BY survey_answered_at DESC NULLS LAST, id DESC
        )
    )
    WHERE timely AND class_value IS NOT NULL
    GROUP BY ALL
)
SELECT f.*, f.responses - r.responses AS response_gap, f.nps - r.nps AS nps_gap
FROM figures f
LEFT JOIN figures r ON r.month = f.month AND r.dedup_key = 'order_reason'
