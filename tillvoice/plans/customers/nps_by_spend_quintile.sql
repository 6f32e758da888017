SELECT CAST(coalesce(fifth, 0) AS INTEGER) AS quintile,
       count(DISTINCT customer_tax_id) AS respondents,
       count(*) FILTER (class_value = 100) AS promoters,
       count(*) FILTER (class_value = 0) AS neutrals,
       count(*) FILTER (class_value = -100) AS detractors,
       count(*) AS responses, avg(class_value) AS nps
FROM rated_responses
LEFT JOIN (
    SELECT tax_id, 1 + 5 * (rank() OVER (ORDER BY spending) - 1) // count(*) OVER () AS fifth
    FROM customer_spend_12m
    WHERE tax_id IS NOT NULL
) ON tax_id = customer_tax_id
GROUP BY quintile
