SELECT DISTINCT r.response_id, p.tax_id, p.customer_gender, CAST(p.years AS VARCHAR) AS age,
       coalesce(p.age_band, 'N/A') AS age_band
FROM clean_responses r
LEFT JOIN aged_profiles p ON p.tax_id = r.customer_tax_id
