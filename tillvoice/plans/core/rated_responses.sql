-- The cleaned responses that enter a score.
SELECT
    *,
    CAST(date_trunc('month', ref_date) AS DATE) AS month,
    year(ref_date) IN (2025, 2026) AS reported,
    CASE classification WHEN 'promoter' THEN 100 WHEN 'neutral' THEN 0 ELSE -100 END AS class_value
FROM clean_responses
WHERE classification IN ('promoter', 'neutral', 'detractor')
