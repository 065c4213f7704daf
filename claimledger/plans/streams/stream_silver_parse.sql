-- uses: strict_silver
SELECT submission_id, path, ingested_time, reference_no, claimant_name, claim_date, claim_amount,
       claim_reason, surrogate_key, missing_fields
FROM strict_silver
WHERE origin = 'texts'
