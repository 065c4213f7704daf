-- uses: worded_lenient_verdicts
SELECT * EXCLUDE (origin)
FROM worded_lenient_verdicts
WHERE origin = 'fields'
