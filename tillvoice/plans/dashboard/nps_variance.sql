SELECT m.store_id, m.month, m.region_id, m.responses, m.nps,
       p.month AS previous_month, p.nps AS previous_nps, m.nps - p.nps AS nps_change,
       m.responses - p.responses AS response_change
FROM nps_by_store_month m
LEFT JOIN nps_by_store_month p ON p.store_id IS NOT DISTINCT FROM m.store_id AND p.month < m.month
QUALIFY 1 = row_number() OVER (PARTITION BY m.store_id, m.month ORDER BY p.month DESC)
