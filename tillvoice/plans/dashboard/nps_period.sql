SELECT
    period,
    count(*) FILTER (class_value = 100) AS promoters,
    count(*) FILTER (class_value = 0) AS neutrals,
    count(*) FILTER (class_value = -100) AS detractors,
    count(*) AS responses,
    round((promoters - detractors) / nullif(responses, 0) * 100) AS nps,
    CASE WHEN promoters < detractors THEN 'Critical'
         WHEN 2 * (promoters - detractors) > responses THEN 'Excellence'
         WHEN responses > 0 THEN 'Quality' END AS nps_band,
    count(DISTINCT store_id) AS stores,
    count(DISTINCT customer_tax_id) AS customers
FROM (
    SELECT *, unnest([strftime(month, '%Y-Q') || quarter(month), strftime(month, '%Y'), 'all'])
        AS period
    FROM rated_responses
    WHERE reported
)
GROUP BY period
