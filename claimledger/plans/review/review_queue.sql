-- uses: gold_records
SELECT path,
       format('Ref: {} | {} | {} ({})', coalesce(reference_no, 'None'), coalesce(claimant_name, 'None'),
              coalesce(format('${:,.2f}', claim_amount), 'N/A'),
              coalesce(strftime(processed_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M'), 'N/A')) AS label,
       surrogate_key, reference_no, claimant_name, claim_date, claim_amount, claim_reason,
       policyholder_db, policy_type_db, policy_status_db, coverage_limit_db, processed_time
FROM gold_records
WHERE claim_status LIKE '%DUPLICATE%'
