SELECT row_no, array_to_string(
    [if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"', coalesce(field, ''))
     FOR field IN [reference_no, policyholder, policy_type, policy_status,
                   coverage_limit::VARCHAR, effective_date::VARCHAR]], ',') AS line
FROM reference_policies
