-- The first row of each stored key, with '' as null.
SELECT reference_no, nullif(policyholder, '') AS policyholder_db,
       nullif(policy_type, '') AS policy_type_db, nullif(policy_status, '') AS policy_status_db,
       coverage_limit AS coverage_limit_db, effective_date
FROM reference_policies
WHERE reference_no <> ''
QUALIFY row_number() OVER (PARTITION BY reference_no ORDER BY row_no) = 1
