-- The non-empty lines of the policy lists, with their unquoted fields if there are six.
-- uses: policy_lists
WITH lines AS (
    SELECT path, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT path, regexp_split_to_array(content, '\r?\n') AS parts FROM policy_lists)
), matched AS (
    SELECT *, regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),){6}') AS has_six,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM lines
    WHERE line <> ''
)
SELECT path, line_no, if(has_six, fields, NULL) AS fields,
       line_no = min(line_no) OVER (PARTITION BY path) AS is_header,
       NOT (has_six AND regexp_full_match(fields[5], '|-?\d+(\.\d+)?') AND (
           fields[6] = '' OR regexp_full_match(fields[6], '\d{4}-\d\d-\d\d')
                             AND TRY_CAST(fields[6] AS DATE) IS NOT NULL)) AS is_bad
FROM matched
