SELECT id AS response_id, survey_answered_at, store_id, store_name, region_id, customer_tax_id,
       spending, score, reason
FROM survey_rows
LEFT JOIN dim_store USING (store_id)
LEFT JOIN customer_spend_12m ON tax_id = customer_tax_id
WHERE store_journey AND classification = 'detractor'
