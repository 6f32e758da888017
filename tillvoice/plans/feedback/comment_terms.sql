SELECT classification,
       CAST(row_number() OVER (PARTITION BY classification ORDER BY ratio DESC, word) AS INTEGER)
           AS position,
       word, documents, other_documents, ratio
FROM (
    SELECT classification, word, count(*) AS documents,
           CAST(sum(count(*)) OVER (PARTITION BY word) - documents AS BIGINT) AS other_documents,
           (documents + 1) / (other_documents + 1) AS ratio
    FROM (
        SELECT DISTINCT external_id, classification, comment,
               unnest(regexp_extract_all(lower(comment), '\pL+')) AS word
        FROM survey_rows
        WHERE class_value IS NOT NULL
    )
    GROUP BY classification, word
)
WHERE documents >= 5
QUALIFY position <= 25
