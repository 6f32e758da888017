SELECT e.classification, e.old_reason, e.new_reason, e.score_band, e.reason_group,
       count(DISTINCT response_id) FILTER (match_step = 'exact') AS exact,
       count(DISTINCT response_id) FILTER (match_step = 'no_punct') AS no_punct,
       count(DISTINCT response_id) FILTER (match_step = 'already_new') AS already_new,
       count(DISTINCT response_id) AS responses, max(ref_date) AS last_used
FROM (
    SELECT lower(base_classification) AS classification, *
    FROM reason_mapping
    WHERE channel = 'Physical Store'
    UNION ALL BY NAME
    SELECT * FROM reason_hits
) e
LEFT JOIN clean_responses USING (response_id)
GROUP BY ALL
