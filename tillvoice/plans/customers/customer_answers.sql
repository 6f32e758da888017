-- The raw answers that are rated, dated and tied to a customer.
SELECT *, CAST(date_trunc('month', answer_date) AS DATE) AS month
FROM survey_rows
WHERE class_value IS NOT NULL AND customer_ref IS NOT NULL AND survey_answered_at IS NOT NULL
