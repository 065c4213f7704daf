-- uses: captured_claims, policies_by_key
WITH candidates AS (
    SELECT submission_id, reference, p.reference_no AS candidate,
           upper(trim(policyholder, E' \t\n\x0B\f\r')) = claimant AS is_held
    FROM captured_claims
    LEFT JOIN policies_by_key p ON levenshtein(reference, p.reference_no) = 1
    WHERE reference IS NOT NULL AND reference NOT IN (SELECT reference_no FROM policies_by_key)
)
SELECT submission_id, reference AS reference_no, count(candidate) AS candidates,
       coalesce(min(candidate) FILTER (is_held), min(candidate)) AS suggestion,
       coalesce(bool_or(is_held), false) AS holder_matches
FROM candidates
GROUP BY submission_id, reference
