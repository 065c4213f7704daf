-- Captured claims (origin 'fields') and parsed texts (origin 'texts'), cleaned and keyed leniently.
-- uses: captured_claims, readable_texts
WITH captured AS (
    SELECT 'fields' AS origin, * EXCLUDE (reference, claimant) FROM captured_claims
    UNION
    SELECT 'texts', submission_id, path, ingested_time,
           nullif(regexp_extract(raw_text, '(?i)Reference\s*(?:Number|No)?\s*:\s*([A-Z0-9-]+)', 1), ''),
           nullif(regexp_extract(raw_text, '(?i)(?:Claimant\s*(?:Name)?|Name)\s*:\s*([A-Z \t.''-]+)', 1), ''),
           coalesce(nullif(regexp_extract(raw_text, '(?i)Date\s*:\s*(\d{4}-\d\d-\d\d)', 1), ''),
                    nullif(regexp_extract(raw_text, '(?i)Date\s*:\s*(\d\d/\d\d/\d{4})', 1), '')),
           TRY_CAST(replace(regexp_extract(raw_text, '(?i)Amount\s*:\s*\$?([\d,]+(?:\.\d\d)?)', 1),
                            ',', '') AS DOUBLE),
           nullif(regexp_extract(raw_text, '(?i)Reason\s*(?:for\s*Claim)?\s*:\s*([^\n]+)', 1), '')
    FROM readable_texts
), cleaned AS (
    SELECT * REPLACE (
        upper(trim(reference_no, E' \t\n\x0B\f\r')) AS reference_no,
        array_to_string([upper(run[1]) || lower(run[2:])
                         FOR run IN regexp_extract_all(trim(claimant_name, E' \t\n\x0B\f\r'), '\pL+|\PL+|^$')],
                        '') AS claimant_name,
        trim(claim_date, E' \t\n\x0B\f\r') AS claim_date,
        trim(claim_reason, E' \t\n\x0B\f\r') AS claim_reason)
    FROM captured
)
SELECT *,
       concat(reference_no, '||', lower(claimant_name), '||', claim_date, '||',
              nullif(claim_amount, 0)::VARCHAR) AS key_text,
       sha256(key_text) AS surrogate_key
FROM cleaned
