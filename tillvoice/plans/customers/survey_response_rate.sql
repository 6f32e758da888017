SELECT
    CAST(date_trunc('month', ordered_at) AS DATE) AS month, tax_id IS NOT NULL AS buyer_known,
    count(*) AS orders, count(a.external_id) AS answered, count(c.external_id) AS counted,
    100 * answered / count(*) AS answered_pct, 100 * counted / count(*) AS counted_pct
FROM order_headers
LEFT JOIN (SELECT DISTINCT external_id FROM survey_responses) a ON a.external_id = order_id
LEFT JOIN (SELECT DISTINCT external_id FROM clean_responses) c ON c.external_id = order_id
WHERE ordered_at IS NOT NULL
GROUP BY month, buyer_known
