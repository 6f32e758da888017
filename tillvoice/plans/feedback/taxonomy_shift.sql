SELECT
    classification, reason,
    count(DISTINCT id_before) AS responses_before,
    count(DISTINCT id_after) AS responses_after,
    100 * responses_before / nullif(all_before, 0) AS pct_before,
    100 * responses_after / nullif(all_after, 0) AS pct_after,
    CASE 0 WHEN responses_after THEN 'retired' WHEN responses_before THEN 'new' ELSE 'both' END
        AS status
FROM (
    SELECT *, CASE WHEN survey_answered_at < DATE '2026-06-19' THEN response_id END AS id_before,
           CASE WHEN id_before IS NULL THEN response_id END AS id_after,
           count(DISTINCT id_before) OVER (PARTITION BY classification) AS all_before,
           count(DISTINCT id_after) OVER (PARTITION BY classification) AS all_after
    FROM rated_reasons
)
GROUP BY classification, reason, all_before, all_after
