-- uses: gold_records, decision_overrides
WITH waiting AS (
    SELECT path, row_number() OVER (PARTITION BY surrogate_key ORDER BY processed_time NULLS LAST, path) AS turn
    FROM gold_records
    WHERE claim_status LIKE '%DUPLICATE%'
), decided AS (
    SELECT *, row_number() OVER (PARTITION BY surrogate_key ORDER BY audited_time, decision_id) AS turn
    FROM decision_overrides
)
SELECT path, g.surrogate_key, decision_id,
       coalesce(d.claim_status, g.claim_status) AS claim_status,
       coalesce(d.rejection_reason, g.rejection_reason) AS rejection_reason,
       if(decision_id IS NULL, is_quarantined, false) AS is_quarantined,
       if(decision_id IS NULL, is_override, true) AS is_override,
       coalesce(d.audited_by, g.audited_by) AS audited_by,
       coalesce(d.audited_time, g.audited_time) AS audited_time
FROM gold_records g
LEFT JOIN waiting w USING (path)
LEFT JOIN decided d ON d.surrogate_key = g.surrogate_key AND d.turn = w.turn
