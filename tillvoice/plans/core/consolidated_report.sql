SELECT DISTINCT
    r.response_id, r.ref_date AS date_modified,
    CAST(date_trunc('month', r.ref_date) AS DATE) AS month,
    r.store_id, s.store_name, s.region_id, s.district_name, s.state, s.store_type,
    m.reason, m.reason_score_band, m.reason_group, r.classification, r.comment, r.score,
    d.tax_id, d.customer_gender, d.age_band, d.age,
    CAST(l.order_date AS DATE) AS order_date, l.order_date AS order_datetime_raw,
    CAST(l.order_date AS DATE) AS order_date_converted, l.order_id,
    CAST(r.classification = 'detractor' AS BIGINT) AS detractors,
    CAST(r.classification = 'neutral' AS BIGINT) AS neutrals,
    CAST(r.classification = 'promoter' AS BIGINT) AS promoters,
    CAST(CASE r.classification WHEN 'detractor' THEN -100 WHEN 'neutral' THEN 0
                               WHEN 'promoter' THEN 100 END AS DOUBLE) AS store_nps,
    CASE r.classification WHEN 'detractor' THEN 'Critical' WHEN 'neutral' THEN 'Quality'
                          ELSE 'Excellence' END AS nps_band,
    CASE r.classification WHEN 'detractor' THEN 1 WHEN 'neutral' THEN 2 ELSE 3 END
        AS nps_band_order,
    t.avg_ticket, t.spending, TIMESTAMP '2026-12-31 12:00:00' AS refreshed_at
FROM clean_responses r
JOIN standard_reasons m ON m.response_id = r.response_id
JOIN response_demographics d ON d.response_id = r.response_id
LEFT JOIN order_lines l ON l.order_id = r.external_id
LEFT JOIN dim_store s ON s.store_id = r.store_id
LEFT JOIN customer_spend_12m t ON t.tax_id = d.tax_id
WHERE year(r.ref_date) IN (2025, 2026)
