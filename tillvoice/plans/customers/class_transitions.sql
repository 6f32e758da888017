WITH days AS (
    SELECT DISTINCT ON (customer_tax_id, answer_date) * FROM customer_answers
    ORDER BY survey_answered_at DESC, id DESC
)
SELECT a.classification AS from_class, b.classification AS to_class, count(*) AS transitions,
       count(DISTINCT a.customer_tax_id) AS customers,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY a.classification) AS share_pct,
       avg(b.answer_date - a.answer_date) AS mean_gap_days
FROM days a
ASOF JOIN days b ON b.customer_tax_id = a.customer_tax_id AND a.answer_date < b.answer_date
GROUP BY a.classification, b.classification
