SELECT
    classification, reason, count(DISTINCT response_id) AS responses,
    CAST(dense_rank() OVER (PARTITION BY classification ORDER BY responses DESC) AS INTEGER)
        AS reason_rank,
    100 * responses / class_size AS share_pct
FROM rated_reasons
JOIN (
    SELECT classification, count(*) AS class_size FROM rated_responses WHERE reported GROUP BY ALL
) USING (classification)
WHERE reported AND classification <> 'neutral'
GROUP BY classification, reason, class_size
QUALIFY reason_rank <= 10
