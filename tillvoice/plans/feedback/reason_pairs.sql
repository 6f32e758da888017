WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY classification, reason_group) AS baskets,
           count(DISTINCT external_id) OVER (PARTITION BY classification) AS all_baskets
    FROM (SELECT DISTINCT external_id, classification, reason_group FROM rated_reasons)
    WHERE external_id IS NOT NULL AND reason_group IS NOT NULL
)
SELECT classification, a.reason_group AS group_a, b.reason_group AS group_b, count(*) AS together,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       together * a.all_baskets / (a.baskets * b.baskets) AS lift
FROM named a
JOIN named b USING (external_id, classification)
WHERE a.reason_group < b.reason_group
GROUP BY classification, a.reason_group, b.reason_group, a.baskets, b.baskets, a.all_baskets
