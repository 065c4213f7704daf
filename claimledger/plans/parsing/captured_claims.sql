-- Each submission of claim_fields once, with reference and name as investigations compare them.
SELECT DISTINCT *,
       nullif(upper(trim(reference_no, E' \t\n\x0B\f\r')), '') AS reference,
       nullif(upper(trim(claimant_name, E' \t\n\x0B\f\r')), '') AS claimant
FROM claim_fields
