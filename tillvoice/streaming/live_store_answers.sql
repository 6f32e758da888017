-- The answers that the live figures count.
SELECT * FROM survey_rows
WHERE store_journey AND class_value IS NOT NULL AND store_id IS NOT NULL AND answer_date IS NOT NULL
