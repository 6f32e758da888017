SELECT classification, frequency_band, count(*) AS customer_count,
       CAST(sum(count(*)) OVER (PARTITION BY classification) AS BIGINT)
           AS total_customers_by_classification,
       round(customer_count / total_customers_by_classification * 100, 1) AS customer_pct
FROM customer_frequency_bands
GROUP BY classification, frequency_band
