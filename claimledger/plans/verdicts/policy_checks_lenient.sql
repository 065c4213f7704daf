-- uses: lenient_verdicts
SELECT submission_id, reference_no, policyholder_db, policy_type_db, policy_status_db,
       coverage_limit_db, is_policy_found, is_name_matched, is_policy_active, is_limit_exceeded,
       amount_difference
FROM lenient_verdicts
WHERE origin = 'fields'
