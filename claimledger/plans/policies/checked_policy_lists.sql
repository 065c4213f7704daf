-- Each policy list with what is wrong with it.
-- uses: policy_csv_lines
SELECT path,
       count(*) FILTER (is_header AND fields = ['reference_no', 'policyholder', 'policy_type',
                        'policy_status', 'coverage_limit', 'effective_date']) > 0 AS header_ok,
       count(*) FILTER (NOT is_header) AS records,
       count(*) FILTER (NOT is_header AND is_bad) AS bad_records,
       min(line_no) FILTER (NOT is_header AND is_bad) AS first_bad_line,
       header_ok AND bad_records = 0 AS accepted
FROM policy_lists
LEFT JOIN policy_csv_lines USING (path)
GROUP BY path
