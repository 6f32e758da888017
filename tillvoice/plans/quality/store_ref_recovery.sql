SELECT
    response_id, store_ref,
    CASE WHEN len(by_code) > 0 THEN 'code' WHEN len(by_name) > 0 THEN 'name' ELSE 'none' END
        AS matched_by,
    len(found) AS candidates, s.store_id, s.store_name, s.region_id
FROM (
    SELECT
        response_id, store_ref,
        ARRAY(SELECT store_id FROM dim_store
              WHERE store_id = TRY_CAST(regexp_extract(store_ref, '[0-9]+') AS BIGINT)) AS by_code,
        ARRAY(SELECT store_id FROM dim_store
              WHERE regexp_extract_all(lower(store_name), '[^+\pZ\t-\r\x85]+')
                  = nullif(regexp_extract_all(lower(store_ref), '[^+\pZ\t-\r\x85]+'), []))
            AS by_name,
    FROM clean_responses c
    JOIN survey_rows ON id = response_id
    WHERE c.store_id IS NULL
), LATERAL (SELECT if(len(by_code) > 0, by_code, by_name) AS found)
LEFT JOIN dim_store s ON [s.store_id] = found
