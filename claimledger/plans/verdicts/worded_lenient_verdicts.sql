-- Lenient verdicts of both origins, with their statuses and reasons.
-- uses: lenient_verdicts
SELECT origin, submission_id, surrogate_key, is_quarantined, reason_code,
       CASE reason_code WHEN 'DUPLICATE' THEN 'FLAGGED - DUPLICATE (UNDER REVIEW)'
                        WHEN 'OK' THEN 'APPROVED' ELSE 'REJECTED' END AS claim_status,
       CASE reason_code
           WHEN 'DUPLICATE' THEN 'This claim has identical details to an already processed claim.'
           WHEN 'POLICY_NOT_FOUND' THEN format(
               'Policy reference ''{}'' was not found in the reference policies database.',
               coalesce(reference_no, 'None'))
           WHEN 'POLICY_INACTIVE' THEN format(
               'Policy ''{}'' is expired or inactive (Status: {}).', reference_no, policy_status_db)
           WHEN 'NAME_MISMATCH' THEN format(
               'Claimant name ''{}'' does not match policyholder name ''{}''.',
               coalesce(claimant_name, 'None'), policyholder_db)
           WHEN 'OVER_LIMIT' THEN format(
               'Claim amount ${:,.2f} exceeds policy limit of ${:,.2f} (Diff: ${:,.2f}).',
               coalesce(claim_amount, 0), coverage_limit_db, amount_difference)
           ELSE 'Verification check successful. All criteria matched.' END AS rejection_reason
FROM lenient_verdicts
