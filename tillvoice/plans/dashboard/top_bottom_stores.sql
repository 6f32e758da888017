SELECT
    side,
    CAST(row_number() OVER (
        PARTITION BY side ORDER BY direction * (promoters - detractors) / responses, store_id
    ) AS INTEGER) AS position,
    store_id, store_name, region_id, promoters, neutrals, detractors, responses, nps
FROM (
    SELECT
        store_id,
        count(*) FILTER (class_value = 100) AS promoters,
        count(*) FILTER (class_value = 0) AS neutrals,
        count(*) FILTER (class_value = -100) AS detractors,
        count(*) AS responses,
        round((promoters - detractors) / nullif(responses, 0) * 100) AS nps,
        unnest(['top', 'bottom']) AS side,
        unnest([-1, 1]) AS direction
    FROM rated_responses
    WHERE reported AND store_id IS NOT NULL
    GROUP BY store_id
    HAVING responses >= 10
)
LEFT JOIN dim_store USING (store_id)
QUALIFY position <= 10
