SELECT DISTINCT
    response_id, classification, match_step,
    upper(left(wording, 1)) || lower(substr(wording, 2)) AS reason,
    reason_score_band, reason_group
FROM (
    SELECT
        r.response_id, r.classification, h.reason_group,
        coalesce(h.match_step, if(r.reason IS NULL, 'no_reason', 'unmapped')) AS match_step,
        coalesce(h.new_reason, r.reason, 'No response') AS wording,
        coalesce(h.score_band,
                 MAP {'detractor': '0-6', 'neutral': '7-8', 'promoter': '9-10'}[r.classification])
            AS reason_score_band
    FROM clean_responses r
    LEFT JOIN reason_hits h USING (response_id)
)
