SELECT store_id,
       CAST(row_number() OVER (PARTITION BY store_id ORDER BY spending DESC, tax_id) AS INTEGER)
           AS position,
       customer_tax_id, id AS response_id, survey_answered_at, score, spending
FROM (
    SELECT DISTINCT ON (customer_tax_id) * FROM customer_answers
    ORDER BY survey_answered_at DESC, id DESC
)
JOIN customer_spend_12m ON tax_id = customer_tax_id
WHERE classification = 'detractor' AND store_id IS NOT NULL AND spending > 0
  AND tax_id <> '99999999999'
QUALIFY position <= 20
