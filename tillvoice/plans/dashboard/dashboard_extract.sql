SELECT
    month, region_id, store_type, customer_gender, age_band,
    count(DISTINCT response_id) AS responses,
    count(DISTINCT response_id) FILTER (classification = 'promoter') AS promoters,
    count(DISTINCT response_id) FILTER (classification = 'neutral') AS neutrals,
    count(DISTINCT response_id) FILTER (classification = 'detractor') AS detractors,
    avg(score) FILTER (row_of_response = 1) AS mean_score,
    count(DISTINCT tax_id) AS customers,
    avg(avg_ticket) FILTER (row_of_customer = 1) AS mean_ticket,
    avg(spending) FILTER (row_of_customer = 1) AS mean_spending
FROM (
    SELECT *, (month, region_id, store_type, customer_gender, age_band) AS cell,
           row_number() OVER (PARTITION BY cell, response_id) AS row_of_response,
           row_number() OVER (PARTITION BY cell, tax_id) AS row_of_customer
    FROM consolidated_report
)
GROUP BY month, region_id, store_type, customer_gender, age_band
