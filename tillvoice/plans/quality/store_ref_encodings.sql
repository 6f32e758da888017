SELECT store_id, CAST(sum(ids) AS BIGINT) AS responses, count(*) AS spellings,
       count(DISTINCT replace(store_ref, '+', ' ')) AS decoded_spellings,
       first(store_ref ORDER BY ids DESC, store_ref) AS top_spelling,
       max(ids) AS top_spelling_responses,
       store_id IN (SELECT store_id FROM dim_store) AS known
FROM (SELECT store_id, store_ref, count(*) AS ids FROM survey_rows GROUP BY ALL)
WHERE store_id IS NOT NULL
GROUP BY store_id
