-- The text that each row of the mapping sheet offers at each step.
SELECT step.name AS match_step, step.place, lower(m.base_classification) AS classification,
       CASE step.name WHEN 'no_punct' THEN f.no_punct_text ELSE f.normal_text END AS match_text,
       m.old_reason, m.new_reason, m.score_band, m.reason_group
FROM reason_mapping m
JOIN (VALUES ('exact', 1), ('no_punct', 2), ('already_new', 3)) step(name, place)
    ON m.channel = 'Physical Store' AND m.base_classification IS NOT NULL
JOIN reason_forms f
    ON f.raw_text = CASE step.name WHEN 'already_new' THEN m.new_reason ELSE m.old_reason END
