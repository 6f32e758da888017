SELECT reason, count(*) AS responses, normal_text, no_punct_text,
       upper(left(reason, 1)) || lower(substr(reason, 2)) AS sentence_text,
       count(*) OVER (PARTITION BY normal_text) AS spellings
FROM survey_rows
JOIN reason_forms ON raw_text = reason
GROUP BY reason, normal_text, no_punct_text
