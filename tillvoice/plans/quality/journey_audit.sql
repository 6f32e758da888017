SELECT month, journey, count(*) AS responses,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY month) AS share_pct,
       store_journey AS kept, min(month) OVER (PARTITION BY journey) AS first_month
FROM (SELECT *, CAST(date_trunc('month', answer_date) AS DATE) AS month FROM survey_rows)
GROUP BY month, journey, store_journey
