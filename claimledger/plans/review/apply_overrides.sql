-- uses: judged_claims, decision_overrides
SELECT submission_id, coalesce(d.claim_status, c.claim_status) AS claim_status,
       coalesce(d.rejection_reason, c.rejection_reason) AS rejection_reason,
       is_duplicate, is_duplicate AND decision_id IS NULL AS is_quarantined,
       decision_id IS NOT NULL AS is_override, audited_by, audited_time
FROM judged_claims c
LEFT JOIN decision_overrides d USING (submission_id)
QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY audited_time DESC, decision_id DESC) = 1
