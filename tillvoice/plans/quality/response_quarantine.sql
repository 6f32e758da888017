SELECT
    r.id AS response_id,
    CASE WHEN NOT r.store_journey THEN 'journey'
         WHEN r.store_ref IS NULL THEN 'no_store_ref'
         WHEN r.classification IS NULL THEN 'no_classification'
         WHEN r.placeholder THEN 'placeholder_store'
         WHEN a.recency > 1 THEN 'superseded'
         WHEN r.survey_answered_at IS NULL THEN 'no_answer_date'
         WHEN r.order_created_at IS NULL THEN 'no_order_date'
         ELSE 'late' END AS drop_reason,
    CASE WHEN a.recency > 1 THEN a.latest_id END AS superseded_by,
    (SELECT count(*) FROM survey_responses s WHERE s.id = r.id) AS copies
FROM survey_rows r
LEFT JOIN store_answers a ON a.id = r.id
WHERE r.id NOT IN (SELECT response_id FROM clean_responses)
