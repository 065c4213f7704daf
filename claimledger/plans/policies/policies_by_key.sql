-- The first row of each key, ignoring case and padding.
SELECT *
FROM (SELECT * REPLACE (upper(trim(reference_no, E' \t\n\x0B\f\r')) AS reference_no) FROM reference_policies)
WHERE reference_no <> ''
QUALIFY row_number() OVER (PARTITION BY reference_no ORDER BY row_no) = 1
