-- The current profiles with their age and age band at the closing run.
SELECT
    *,
    2026 - year(customer_birth_date) AS years,
    CASE WHEN years >= 65 THEN '65+' WHEN years >= 55 THEN '55-64' WHEN years >= 45 THEN '45-54'
         WHEN years >= 35 THEN '35-44' WHEN years >= 25 THEN '25-34' WHEN years >= 0 THEN '18-24'
         ELSE 'N/A' END AS age_band
FROM current_profiles
