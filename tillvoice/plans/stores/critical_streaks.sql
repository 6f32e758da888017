WITH critical AS (
    SELECT *, month - INTERVAL 1 MONTH IS DISTINCT FROM
              lag(month) OVER (PARTITION BY store_id ORDER BY month) AS opens
    FROM nps_by_store_month
    WHERE store_id IS NOT NULL AND nps_band = 'Critical'
)
SELECT c.store_id, o.month AS first_month, max(c.month) AS last_month,
       CAST(count(*) AS INTEGER) AS months, CAST(sum(c.responses) AS BIGINT) AS responses,
       c.region_id, last_month = DATE '2026-12-01' AS ongoing
FROM critical c
ASOF JOIN (SELECT * FROM critical WHERE opens) o ON o.store_id = c.store_id AND c.month >= o.month
GROUP BY c.store_id, o.month, c.region_id
HAVING months >= 2
