WITH months AS (
    SELECT CAST(date_trunc('month', ref_date) AS DATE) AS report_month,
           CAST(date_trunc('month', min(order_date)) AS DATE) AS order_month
    FROM clean_responses
    LEFT JOIN order_lines ON order_id = external_id
    GROUP BY response_id, ref_date
)
SELECT
    month,
    count(*) FILTER (basis = 'report') AS by_ref_date,
    count(*) FILTER (basis = 'order') AS by_order_date,
    count(*) FILTER (other_month IS NULL) AS without_order,
    count(*) FILTER (basis = 'report' AND other_month <> month) AS moved_out,
    count(*) FILTER (basis = 'order' AND other_month <> month) AS moved_in,
    without_order + moved_out - moved_in AS difference
FROM (
    SELECT 'report' AS basis, report_month AS month, order_month AS other_month FROM months
    UNION ALL
    SELECT 'order', order_month, report_month FROM months WHERE order_month IS NOT NULL
)
GROUP BY month
