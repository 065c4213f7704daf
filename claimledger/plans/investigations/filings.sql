-- The submissions that name a claimant and a known policy.
-- uses: captured_claims, policies_by_key
SELECT submission_id, claimant, reference
FROM captured_claims
WHERE claimant IS NOT NULL AND reference IN (SELECT reference_no FROM policies_by_key)
