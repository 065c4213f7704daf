-- DuckDB measures edit distance in bytes, so each character is first given a byte of its own.
-- uses: judged_claims
WITH named AS (
    SELECT submission_id,
           lower(trim(regexp_replace(claimant_name, '\s+', ' ', 'g'), ' ')) AS claimant,
           lower(trim(regexp_replace(policyholder_db, '\s+', ' ', 'g'), ' ')) AS holder
    FROM judged_claims
    WHERE claim_status = 'REJECTED - CLAIMANT MISMATCH'
), lettered AS (
    SELECT *, array_to_string(list_distinct(string_split(claimant || holder, '')), '') AS letters,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
    FROM named
)
SELECT submission_id, claimant, holder,
       levenshtein(translate(claimant, letters, bytes), translate(holder, letters, bytes))::INT AS distance,
       CASE WHEN claimant = '' THEN 'MISSING'
            WHEN distance = 0 THEN 'SPACING'
            WHEN list_sort(string_split(claimant, ' ')) = list_sort(string_split(holder, ' ')) THEN 'REORDERED'
            WHEN distance <= 2 THEN 'TYPO'
            WHEN split_part(claimant, ' ', -1) = split_part(holder, ' ', -1) THEN 'SAME_SURNAME'
            ELSE 'OTHER' END AS kind
FROM lettered
