-- uses: strict_verdicts, lenient_verdicts
SELECT s.reason_code AS strict_code, l.reason_code AS lenient_code,
       count(*) AS claims, min(submission_id) AS example_id
FROM strict_verdicts s
JOIN lenient_verdicts l USING (origin, submission_id)
WHERE origin = 'texts'
GROUP BY ALL
