-- uses: judged_claims
SELECT c.submission_id, ingested_time + INTERVAL 72 HOUR AS deadline, decision_id, audited_time,
       CASE WHEN decision_id IS NOT NULL THEN 'IN_TIME'
            WHEN deadline < greatest((SELECT max(ingested_time) FROM claim_fields),
                                     (SELECT max(audited_time) FROM audit_decisions)) THEN 'OVERDUE'
            ELSE 'PENDING' END AS outcome
FROM judged_claims c
LEFT JOIN audit_decisions d ON d.submission_id = c.submission_id
     AND audited_time BETWEEN ingested_time AND ingested_time + INTERVAL 72 HOUR
WHERE is_duplicate
QUALIFY row_number() OVER (PARTITION BY c.submission_id ORDER BY audited_time, decision_id) = 1
