-- uses: filings
WITH RECURSIVE filed AS (
    SELECT DISTINCT claimant, reference FROM filings
), links AS (
    SELECT DISTINCT a.reference, b.reference AS other FROM filed a JOIN filed b USING (claimant)
), reached(reference, root) AS (
    SELECT reference, reference FROM links GROUP BY reference HAVING min(other) = reference
    UNION
    SELECT other, root FROM reached JOIN links USING (reference) WHERE root < other
), members AS (
    SELECT reference, min(root) AS ring_id FROM reached GROUP BY reference
), rings AS (
    SELECT ring_id, count(DISTINCT reference) AS ring_policies,
           count(DISTINCT claimant) AS ring_claimants, count(*) AS ring_claims
    FROM members
    JOIN filings USING (reference)
    GROUP BY ring_id
)
SELECT reference AS reference_no, rings.*
FROM members
JOIN rings USING (ring_id)
WHERE ring_policies > 1
