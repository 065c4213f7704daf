-- uses: policy_list_records, policies_by_key
WITH records AS (
    SELECT * REPLACE (coalesce(upper(trim(reference_no, E' \t\n\x0B\f\r')), '') AS reference_no)
    FROM policy_list_records
)
SELECT records.*,
       CASE WHEN reference_no = '' THEN 'no_key'
            WHEN reference_no IN (SELECT reference_no FROM policies_by_key) THEN 'in_master'
            WHEN row_number() OVER (
                PARTITION BY reference_no ORDER BY modification_time DESC, path DESC, line_no) > 1
                THEN 'superseded'
            ELSE 'added' END AS outcome
FROM records
JOIN policy_lists USING (path)
