-- uses: policies_by_key, prepared_changes
WITH states AS (
    SELECT * EXCLUDE (change_seq) RENAME (changed_time AS valid_from) FROM prepared_changes
    QUALIFY row_number() OVER (PARTITION BY reference_no, changed_time ORDER BY change_seq DESC) = 1
    UNION ALL BY NAME
    SELECT * EXCLUDE (row_no) FROM policies_by_key
), openings AS (
    SELECT *, (policyholder, policy_type, policy_status, coverage_limit, effective_date) AS state
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY reference_no ORDER BY valid_from NULLS FIRST)
)
SELECT reference_no, (row_number() OVER versions)::INT AS version, policyholder, policy_type,
       policy_status, coverage_limit, effective_date, valid_from,
       lead(valid_from) OVER versions AS valid_to, lead(valid_from) OVER versions IS NULL AS is_current
FROM openings
WINDOW versions AS (PARTITION BY reference_no ORDER BY valid_from NULLS FIRST)
