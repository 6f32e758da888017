SELECT
    ref_date, age_band,
    count(DISTINCT response_id) AS responses,
    count(DISTINCT response_id) FILTER (classification = 'promoter') AS promoters,
    count(DISTINCT response_id) FILTER (classification = 'neutral') AS neutrals,
    count(DISTINCT response_id) FILTER (classification = 'detractor') AS detractors
FROM (
    SELECT DATE '2025-01-01' + CAST(range AS INTEGER) AS ref_date,
           unnest(['18-24', '25-34', '35-44', '45-54', '55-64', '65+', 'ALL', 'N/A']) AS age_band
    FROM range(730)
)
LEFT JOIN (SELECT * FROM clean_responses JOIN response_demographics USING (response_id))
    USING (ref_date, age_band)
GROUP BY ref_date, age_band
