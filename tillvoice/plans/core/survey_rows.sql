-- Each raw survey id once, with the keys and flags that are read out of its text.
SELECT
    *,
    TRY_CAST(regexp_extract(replace(store_ref, '+', ' '), '^\s*L?(\d+)', 1) AS BIGINT) AS store_id,
    lpad(customer_ref, 11, '0') AS customer_tax_id,
    coalesce(journey LIKE '%physical%' OR journey LIKE '%transactional%', false) AS store_journey,
    lower(regexp_replace(store_ref, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
        IN ('delivery', 'market_research', 'last_purchase_store', 'physical') AS placeholder,
    CASE classification WHEN 'promoter' THEN 100 WHEN 'neutral' THEN 0 WHEN 'detractor' THEN -100
    END AS class_value,
    CAST(survey_answered_at AS DATE) AS answer_date
FROM (SELECT DISTINCT * FROM survey_responses)
