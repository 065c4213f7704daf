-- uses: strict_silver, gold_records
WITH submissions AS (
    SELECT submission_id, ingested_time, key_text FROM strict_silver WHERE origin = 'fields'
    UNION
    SELECT submission_id, t.ingested_time, coalesce(key_text, '||||||')
    FROM claim_texts t
    LEFT JOIN (FROM strict_silver WHERE origin = 'texts') USING (submission_id)
    WHERE submission_id NOT IN (SELECT submission_id FROM claim_fields)
), flagged AS (
    SELECT *, key_text <> '||||||' AND row_number() OVER (
        PARTITION BY key_text ORDER BY ingested_time, submission_id) > 1 AS is_duplicate
    FROM submissions
), decided AS (
    SELECT *, coalesce(new_status, 'APPROVED') AS status
    FROM (SELECT DISTINCT * FROM audit_decisions)
), checked AS (
    SELECT decision_id, d.submission_id, audited_by, audited_time, [
        if(d.submission_id IS NULL AND d.surrogate_key IS NULL, 'NO_TARGET', NULL),
        if(d.submission_id IS NOT NULL AND c.submission_id IS NULL, 'UNKNOWN_SUBMISSION', NULL),
        if(d.surrogate_key IS NOT NULL
           AND NOT EXISTS (FROM gold_records g WHERE g.surrogate_key = d.surrogate_key), 'UNKNOWN_KEY', NULL),
        if(NOT is_duplicate, 'NOT_A_DUPLICATE', NULL),
        if(audited_time < ingested_time, 'BEFORE_ARRIVAL', NULL),
        if(status NOT IN ('APPROVED', 'REJECTED'), 'ODD_STATUS', NULL),
        if(coalesce(trim(audited_by, E' \t\n\x0B\f\r'), '') = '', 'UNSIGNED', NULL),
        if(c.submission_id IS NOT NULL AND status <> first_value(status) OVER (
               PARTITION BY d.submission_id ORDER BY audited_time DESC, decision_id DESC), 'OVERTURNED', NULL)
    ] AS labels
    FROM decided d
    LEFT JOIN flagged c ON c.submission_id = d.submission_id
)
SELECT * EXCLUDE (labels), [label FOR label IN labels IF label IS NOT NULL] AS findings
FROM checked
WHERE list_count(labels) > 0
