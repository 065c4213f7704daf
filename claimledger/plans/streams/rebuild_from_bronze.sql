-- uses: strict_verdicts, worded_lenient_verdicts, decision_overrides
SELECT submission_id, s.surrogate_key AS old_key, l.surrogate_key AS new_key,
       coalesce(d.claim_status, s.claim_status) AS old_status,
       coalesce(d.claim_status, l.claim_status) AS new_status,
       coalesce(d.rejection_reason, l.rejection_reason) AS rejection_reason,
       l.is_quarantined AS is_duplicate, decision_id IS NOT NULL AS is_override,
       CASE WHEN decision_id IS NOT NULL OR l.is_quarantined = s.is_duplicate THEN NULL
            WHEN l.is_quarantined THEN 'ENTERED' ELSE 'LEFT' END AS review_change
FROM worded_lenient_verdicts l
JOIN strict_verdicts s USING (origin, submission_id)
LEFT JOIN decision_overrides d USING (submission_id)
WHERE origin = 'texts'
QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY audited_time DESC, decision_id DESC) = 1
