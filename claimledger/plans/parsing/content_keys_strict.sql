-- uses: strict_silver
SELECT submission_id, reference_no, claimant_name, claim_date, claim_amount, claim_reason,
       key_text, surrogate_key, missing_fields
FROM strict_silver
WHERE origin = 'fields'
