SELECT
    CASE WHEN store_ref IS NULL THEN 'missing' WHEN placeholder THEN 'placeholder'
         WHEN r.store_id IS NULL THEN 'no_code' WHEN contains(store_ref, '+') THEN 'plus_encoded'
         WHEN contains(store_ref, '-') THEN 'composite' ELSE 'plain' END AS ref_kind,
    count(*) AS responses,
    count(DISTINCT store_ref) AS spellings,
    count(DISTINCT r.store_id) AS stores,
    count(r.store_id) - count(s.store_id) AS unknown_store_responses
FROM survey_rows r
LEFT JOIN dim_store s ON s.store_id = r.store_id
GROUP BY ref_kind
