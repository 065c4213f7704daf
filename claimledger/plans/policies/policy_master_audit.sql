-- uses: policies_by_key
WITH audited AS (
    SELECT p.row_no, coalesce(f.reference_no, '') AS policy_key, f.row_no AS first_row_no,
           [problem FOR problem IN [
               if(f.row_no IS NULL, 'BLANK_KEY', NULL),
               if(f.reference_no <> p.reference_no, 'UNCLEAN_KEY', NULL),
               if(p.row_no > f.row_no, 'REPEATED_KEY', NULL),
               if(p.row_no > f.row_no
                  AND (p.policyholder, p.policy_type, p.policy_status, p.coverage_limit, p.effective_date)
                      IS DISTINCT FROM
                      (f.policyholder, f.policy_type, f.policy_status, f.coverage_limit, f.effective_date),
                  'CONFLICT', NULL),
               if(coalesce(trim(p.policyholder, E' \t\n\x0B\f\r'), '') = '', 'NO_HOLDER', NULL),
               if(p.policy_status IN ('Active', 'Expired', 'Suspended'), NULL, 'ODD_STATUS'),
               if(p.coverage_limit > 0, NULL, 'NO_LIMIT')
           ] IF problem IS NOT NULL] AS problems
    FROM reference_policies p
    LEFT JOIN policies_by_key f ON f.reference_no = upper(trim(p.reference_no, E' \t\n\x0B\f\r'))
)
SELECT * FROM audited WHERE len(problems) > 0
