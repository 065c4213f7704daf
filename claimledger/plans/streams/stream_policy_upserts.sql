-- uses: policies_by_key, prepared_changes, policy_entry_validation
SELECT *
FROM (SELECT * EXCLUDE (row_no) FROM policies_by_key
      UNION ALL BY NAME
      SELECT * EXCLUDE (changed_time) FROM prepared_changes
      WHERE change_seq IN (SELECT change_seq FROM policy_entry_validation WHERE accepted))
QUALIFY row_number() OVER (PARTITION BY reference_no ORDER BY change_seq DESC NULLS LAST) = 1
