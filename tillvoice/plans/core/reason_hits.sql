-- The mapping rows that each cleaned response hits at its first step with any hit.
SELECT r.response_id, o.*
FROM clean_responses r
JOIN reason_forms f ON f.raw_text = r.reason
JOIN mapping_offers o
    ON o.classification = r.classification
   AND o.match_text = CASE o.match_step WHEN 'no_punct' THEN f.no_punct_text ELSE f.normal_text END
QUALIFY o.place = min(o.place) OVER (PARTITION BY r.response_id)
