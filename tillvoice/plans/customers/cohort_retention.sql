SELECT month AS cohort_month, classification, CAST(later AS INTEGER) AS months_after,
       count(*) AS customers, count(tax_id) AS active, 100 * active / customers AS active_pct
FROM (
    SELECT *, unnest(range(1, 13)) AS later
    FROM (
        SELECT DISTINCT ON (customer_tax_id) * FROM customer_answers ORDER BY survey_answered_at, id
    )
)
LEFT JOIN (
    SELECT DISTINCT tax_id, date_trunc('month', order_date) AS bought
    FROM keyed_lines
    WHERE line_value > 0
) ON tax_id = customer_tax_id AND bought = month + to_months(later)
WHERE month + to_months(later) <= DATE '2026-12-01'
GROUP BY month, classification, later
