SELECT 'nps_period' AS table_name, count(*) AS row_count FROM nps_period
UNION ALL SELECT 'nps_monthly_trend', count(*) FROM nps_monthly_trend
UNION ALL SELECT 'nps_by_store_month', count(*) FROM nps_by_store_month
UNION ALL SELECT 'nps_variance', count(*) FROM nps_variance
UNION ALL SELECT 'nps_by_region_month', count(*) FROM nps_by_region_month
UNION ALL SELECT 'top_bottom_stores', count(*) FROM top_bottom_stores
UNION ALL SELECT 'nps_by_store_type', count(*) FROM nps_by_store_type
UNION ALL SELECT 'nps_by_region_district', count(*) FROM nps_by_region_district
UNION ALL SELECT 'nps_by_gender_age', count(*) FROM nps_by_gender_age
UNION ALL SELECT 'spine_coverage', count(*) FROM spine_coverage
UNION ALL SELECT 'nps_by_purchase_frequency', count(*) FROM nps_by_purchase_frequency
UNION ALL SELECT 'top_reasons', count(*) FROM top_reasons
