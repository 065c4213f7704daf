-- uses: readable_texts, strict_silver
WITH lines AS (
    SELECT submission_id, ingested_time, unnest(string_split(raw_text, chr(10))) AS line
    FROM (SELECT DISTINCT * FROM readable_texts)
), labelled AS (
    SELECT *, lower(trim(regexp_replace(split_part(line, ':', 1), '\s+', ' ', 'g'))) AS label
    FROM lines
    WHERE regexp_matches(line, '^[A-Za-z \t]{1,40}:')
), incomplete AS (
    SELECT DISTINCT submission_id FROM strict_silver WHERE origin = 'texts' AND len(missing_fields) > 0
)
SELECT label, count(*) AS occurrences, count(DISTINCT l.submission_id) AS documents,
       count(DISTINCT i.submission_id) AS incomplete_documents, min(ingested_time) AS first_seen
FROM labelled l
LEFT JOIN incomplete i ON i.submission_id = l.submission_id
WHERE label <> ''
GROUP BY label
