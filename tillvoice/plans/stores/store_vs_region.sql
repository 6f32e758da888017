WITH regional AS (
    SELECT store_id, region_id, class_value FROM rated_responses JOIN dim_store USING (store_id)
)
SELECT
    store_id, region_id,
    count(own) AS responses, avg(own) AS nps, count(peer) AS peer_responses, avg(peer) AS peer_nps,
    1.96 * sqrt(var_samp(own) / responses + var_samp(peer) / peer_responses) AS margin,
    CASE WHEN nps - peer_nps > margin THEN 'above' WHEN peer_nps - nps > margin THEN 'below'
         ELSE 'level' END AS verdict
FROM (
    SELECT s.store_id, region_id,
           CASE WHEN r.store_id = s.store_id THEN class_value END AS own,
           CASE WHEN r.store_id <> s.store_id THEN class_value END AS peer
    FROM dim_store s
    JOIN regional r USING (region_id)
)
GROUP BY store_id, region_id
HAVING responses >= 2 AND peer_responses >= 2
