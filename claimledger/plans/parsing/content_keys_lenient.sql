-- uses: lenient_silver
SELECT submission_id, reference_no, claimant_name, claim_date, claim_amount, claim_reason,
       key_text, surrogate_key
FROM lenient_silver
WHERE origin = 'fields'
