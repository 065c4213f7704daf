-- Each decision once, with what it sets on a verdict.
SELECT DISTINCT decision_id, submission_id, surrogate_key, audited_time,
       coalesce(new_status, 'APPROVED') AS claim_status,
       'Auditor Override: ' || if(new_status = 'REJECTED', 'Auditor Confirmed Duplicate: ', '')
           || coalesce(auditor_comment, 'Manual Auditor Override') AS rejection_reason,
       coalesce(audited_by, 'Auditor-1') AS audited_by
FROM audit_decisions
