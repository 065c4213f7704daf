-- uses: captured_claims, claim_versions, version_pairs
WITH RECURSIVE reached(version_id, root) AS (
    SELECT submission_id, submission_id FROM claim_versions
    UNION
    SELECT other_id, root FROM reached JOIN version_pairs ON submission_id = version_id AND root < other_id
), members AS (
    SELECT c.submission_id, c.ingested_time, coalesce(min(root), c.submission_id) AS family
    FROM captured_claims c
    LEFT JOIN claim_versions v USING (reference, claimant, claim_date, claim_amount)
    LEFT JOIN reached ON version_id = v.submission_id
    GROUP BY c.submission_id, c.ingested_time
)
SELECT submission_id, first_value(submission_id) OVER whole AS family_id,
       last_value(submission_id) OVER whole AS latest_id, count(*) OVER whole AS family_size
FROM members
WINDOW whole AS (PARTITION BY family ORDER BY ingested_time, submission_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
