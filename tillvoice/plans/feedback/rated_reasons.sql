-- The rated responses, once per standard reason.
SELECT r.* EXCLUDE (reason), s.reason, s.reason_group
FROM rated_responses r
JOIN standard_reasons s USING (response_id)
