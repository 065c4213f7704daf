SELECT store, nullif(reference_no, '') AS reference_no, nullif(policyholder, '') AS policyholder,
       nullif(policy_type, '') AS policy_type, nullif(policy_status, '') AS policy_status,
       coverage_limit, effective_date, 0::BIGINT AS gold_rows
FROM (SELECT 'fresh' AS store, * FROM default_policies
      UNION ALL BY NAME
      SELECT 'existing' AS store, * FROM reference_policies)
