SELECT store_id, window_start, count(*) AS responses,
       count(*) FILTER (class_value = -100) AS detractors
FROM (SELECT *, answer_date - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM live_store_answers)
GROUP BY store_id, window_start
HAVING detractors >= 3 AND detractors > responses / 2
