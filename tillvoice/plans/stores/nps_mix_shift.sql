WITH shares AS (
    SELECT month, store_id, count(*) AS responses, avg(class_value) AS nps,
           count(*) / sum(count(*)) OVER (PARTITION BY month) AS share,
           CAST(month + INTERVAL 1 MONTH AS DATE) AS next_month
    FROM rated_responses
    GROUP BY month, store_id
)
SELECT month, store_id, previous_responses, responses,
       (w1 - w0) * (n0 + n1) / 2 AS mix_effect, (n1 - n0) * (w0 + w1) / 2 AS rate_effect
FROM (
    SELECT coalesce(b.month, a.next_month) AS month, coalesce(b.store_id, a.store_id) AS store_id,
           coalesce(a.responses, 0) AS previous_responses, coalesce(b.responses, 0) AS responses,
           coalesce(a.share, 0) AS w0, coalesce(b.share, 0) AS w1,
           coalesce(a.nps, b.nps) AS n0, coalesce(b.nps, a.nps) AS n1
    FROM shares a
    FULL JOIN shares b ON b.month = a.next_month AND b.store_id IS NOT DISTINCT FROM a.store_id
)
WHERE month IN (SELECT month FROM shares) AND month IN (SELECT next_month FROM shares)
