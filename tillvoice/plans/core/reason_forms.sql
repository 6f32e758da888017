-- Every reason text of the surveys and the mapping sheet, with the forms that it is compared in.
SELECT
    raw_text,
    upper(regexp_replace(
        regexp_replace(regexp_replace(raw_text, '[\x{200B}\x{200D}\x{2060}\x{FE0F}]', '', 'g'),
                       '\s+', ' ', 'g'),
        '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS normal_text,
    translate(normal_text, '/,()', '') AS no_punct_text
FROM (
    SELECT reason AS raw_text FROM survey_responses
    UNION SELECT old_reason FROM reason_mapping
    UNION SELECT new_reason FROM reason_mapping
)
WHERE raw_text IS NOT NULL
