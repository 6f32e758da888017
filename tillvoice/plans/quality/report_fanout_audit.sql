SELECT response_id, month, classification, count(*) AS report_rows,
       count(DISTINCT (reason, reason_score_band, reason_group)) AS reason_variants,
       count(DISTINCT (customer_gender, age)) AS profile_variants,
       count(DISTINCT [order_datetime_raw]) AS order_times
FROM consolidated_report
GROUP BY response_id, month, classification
HAVING report_rows >= 2
