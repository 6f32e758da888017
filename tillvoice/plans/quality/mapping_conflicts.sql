SELECT match_step, classification, match_text, targets, mapping_rows,
       count(DISTINCT response_id) AS responses
FROM (
    SELECT match_step, classification, match_text, count(*) AS mapping_rows,
           count(DISTINCT (new_reason, score_band, reason_group)) AS targets
    FROM mapping_offers
    GROUP BY ALL
)
LEFT JOIN reason_hits USING (match_step, classification, match_text)
WHERE targets >= 2
GROUP BY ALL
