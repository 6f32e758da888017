SELECT
    week_start, count(*) AS responses, count(*) FILTER (NOT store_journey) AS dropped,
    100 * dropped / responses AS dropped_pct, 5 * dropped > responses AS alert,
    first(journey ORDER BY journey_size DESC, journey)
        FILTER (NOT store_journey AND journey IS NOT NULL) AS top_dropped_journey
FROM (
    SELECT *, CAST(date_trunc('week', answer_date) AS DATE) AS week_start,
           count(*) OVER (PARTITION BY week_start, journey) AS journey_size
    FROM survey_rows
    WHERE answer_date IS NOT NULL
)
GROUP BY week_start
