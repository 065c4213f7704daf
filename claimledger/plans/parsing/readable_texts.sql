-- The Bronze rows whose extraction did not fail, repeats included.
SELECT * REPLACE (coalesce(raw_text, '') AS raw_text)
FROM claim_texts
WHERE NOT starts_with(coalesce(raw_text, ''), 'Parsing Error:')
