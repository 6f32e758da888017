SELECT id AS response_id, ref_date, survey_answered_at, order_created_at, external_id, store_id,
       customer_tax_id, classification, score, reason, comment
FROM store_answers
WHERE recency = 1 AND timely
