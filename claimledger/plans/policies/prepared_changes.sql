-- The edits that name a policy, trimmed and with defaults.
SELECT DISTINCT change_seq, changed_time,
       upper(trim(reference_no, E' \t\n\x0B\f\r')) AS reference_no,
       coalesce(trim(policyholder, E' \t\n\x0B\f\r'), 'Unknown') AS policyholder,
       coalesce(trim(policy_type, E' \t\n\x0B\f\r'), 'General') AS policy_type,
       coalesce(trim(policy_status, E' \t\n\x0B\f\r'), 'Active') AS policy_status,
       coalesce(coverage_limit, 0) AS coverage_limit,
       coalesce(effective_date, DATE '2026-01-01') AS effective_date
FROM policy_changes
WHERE trim(reference_no, E' \t\n\x0B\f\r') <> ''
