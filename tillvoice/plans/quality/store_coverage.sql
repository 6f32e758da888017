SELECT store_id, store_name, store_type, region_id, district_name, state,
       s.store_id IS NOT NULL AS known, count(response_id) AS responses,
       24 - count(DISTINCT date_trunc('month', ref_date)) AS silent_months,
       max(ref_date) AS last_response
FROM dim_store s
FULL JOIN (SELECT * FROM clean_responses WHERE year(ref_date) IN (2025, 2026)) USING (store_id)
WHERE store_id IS NOT NULL
GROUP BY ALL
