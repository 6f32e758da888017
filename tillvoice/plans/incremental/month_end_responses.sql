-- The cleaned responses as they stood at the end of each month, cleaned anew for each.
SELECT month_ended, a.*
FROM (
    SELECT CAST(DATE '2025-01-01' + to_months(range) AS DATE) AS month_ended FROM range(24)
    UNION
    SELECT CAST(date_trunc('month', answer_date) - to_months(unnest([0, 1])) AS DATE)
    FROM store_answers
)
JOIN store_answers a ON answer_date < month_ended + INTERVAL 1 MONTH
QUALIFY timely AND recency = min(recency) OVER (PARTITION BY month_ended, latest_id)
