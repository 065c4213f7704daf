-- The typed records of the valid policy lists.
-- uses: policy_csv_lines, checked_policy_lists
SELECT path, line_no, nullif(fields[1], '') AS reference_no, nullif(fields[2], '') AS policyholder,
       nullif(fields[3], '') AS policy_type, nullif(fields[4], '') AS policy_status,
       coalesce(TRY_CAST(fields[5] AS DOUBLE), 0) AS coverage_limit,
       TRY_CAST(fields[6] AS DATE) AS effective_date
FROM policy_csv_lines
JOIN checked_policy_lists USING (path)
WHERE accepted AND NOT is_header
