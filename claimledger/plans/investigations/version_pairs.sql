-- All ordered pairs of versions that differ in exactly one field, by brute force.
-- uses: claim_versions
SELECT a.submission_id, b.submission_id AS other_id, b.ingested_time AS other_time,
       (b.ingested_time, b.submission_id) < (a.ingested_time, a.submission_id) AS other_is_earlier,
       CASE WHEN a.claimant <> b.claimant THEN 'claimant_name'
            WHEN a.claim_date <> b.claim_date THEN 'claim_date'
            ELSE 'claim_amount' END AS changed_field,
       a.claim_amount - b.claim_amount AS amount_change
FROM claim_versions a
JOIN claim_versions b USING (reference)
WHERE (a.claimant <> b.claimant)::INT + (a.claim_date <> b.claim_date)::INT
      + (a.claim_amount <> b.claim_amount)::INT = 1
