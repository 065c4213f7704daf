-- uses: policy_list_records
SELECT *
FROM policy_list_records
WHERE path IN (SELECT path FROM policy_files)
