-- Claims cleaned and keyed strictly. Their origin is 'fields', 'texts' or the desk's 'records'.
-- uses: captured_claims, readable_texts, gold_records
WITH captured AS (
    SELECT 'fields' AS origin, * EXCLUDE (reference, claimant) FROM captured_claims
    UNION ALL
    SELECT 'texts', submission_id, path, ingested_time,
           regexp_extract(raw_text, '(?i)Reference\s*(?:No|Number)?\s*:\s*([A-Z0-9-]+)', 1),
           regexp_extract(raw_text, '(?i)Claimant\s*(?:Name)?\s*:\s*([A-Z \t.''-]+)', 1),
           regexp_extract(raw_text, '(?i)Claim\s*Date\s*:\s*([\d-]+)', 1),
           TRY_CAST(replace(regexp_extract(raw_text, '(?i)Claim\s*Amount\s*:\s*\$?([\d,.]+)', 1),
                            ',', '') AS DOUBLE),
           regexp_extract(raw_text, '(?i)Reason\s*(?:for\s*Claim)?\s*:\s*([^\n]+)', 1)
    FROM readable_texts
    UNION ALL
    SELECT 'records', NULL, path, processed_time, reference_no, claimant_name, claim_date,
           claim_amount, claim_reason
    FROM gold_records
), cleaned AS (
    SELECT * REPLACE (
        upper(trim(coalesce(reference_no, ''), ' ')) AS reference_no,
        array_to_string([upper(word[1]) || word[2:]
                         FOR word IN string_split(lower(trim(coalesce(claimant_name, ''), ' ')), ' ')],
                        ' ') AS claimant_name,
        coalesce(claim_date, '') AS claim_date,
        coalesce(claim_reason, '') AS claim_reason)
    FROM captured
)
SELECT *,
       trim(replace(claim_amount::VARCHAR, '.', ''), '0') AS digits,
       CASE WHEN claim_amount >= 1e7
            THEN digits[1] || '.' || coalesce(nullif(digits[2:], ''), '0')
                 || 'E' || floor(log10(claim_amount))::INT
            ELSE coalesce(claim_amount::VARCHAR, '') END AS amount_text,
       concat_ws('||', reference_no, claimant_name, claim_date, amount_text) AS key_text,
       sha256(key_text) AS surrogate_key,
       [field FOR field IN [if(reference_no = '', 'reference_no', NULL),
                            if(claimant_name = '', 'claimant_name', NULL),
                            if(claim_date = '', 'claim_date', NULL),
                            if(claim_amount IS NULL, 'claim_amount', NULL),
                            if(claim_reason = '', 'claim_reason', NULL)]
        IF field IS NOT NULL] AS missing_fields
FROM cleaned
