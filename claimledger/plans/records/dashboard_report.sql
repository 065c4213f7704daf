-- uses: gold_records
SELECT path, concat(surrogate_key[:12], '...') AS short_key,
       coalesce(reference_no, 'N/A') AS ref_no,
       coalesce(claimant_name, 'N/A') AS claimant,
       coalesce(format('${:,.2f}', claim_amount), 'N/A') AS amount,
       coalesce(claim_date, 'N/A') AS claim_date,
       if(policyholder_db <> '', policyholder_db, 'NOT FOUND') AS policy_owner,
       if(policy_status_db <> '', policy_status_db, 'N/A') AS policy_status,
       if(coverage_limit_db <> 0, format('${:,.2f}', coverage_limit_db), 'N/A') AS policy_limit,
       if(claim_status LIKE '%DUPLICATE%', 'DUPLICATE', claim_status) AS outcome,
       coalesce(rejection_reason, '') AS audit_reason,
       original_pdf_source AS original_filename
FROM gold_records
