-- uses: judged_claims
WITH dated AS (
    SELECT *, trim(claim_date, E' \t\n\x0B\f\r') AS written,
           if(regexp_full_match(written, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}') AND written NOT LIKE '%0000%',
              try_strptime(written, ['%Y-%m-%d', '%d/%m/%Y'])::DATE, NULL) AS loss_date
    FROM judged_claims
    WHERE claim_status = 'APPROVED'
), warned AS (
    SELECT submission_id, reference_no, loss_date,
           [warning FOR warning IN [if(claim_amount > 0, NULL, 'NO_AMOUNT'),
                                    if(coverage_limit_db IS NULL, 'NO_LIMIT', NULL),
                                    if(policy_status_db IS NULL, 'NO_STATUS', NULL),
                                    if(loss_date IS NULL, 'NO_DATE', NULL),
                                    if(loss_date > day, 'FUTURE_DATE', NULL),
                                    if(loss_date < effective_date, 'BEFORE_COVER', NULL)]
            IF warning IS NOT NULL] AS warnings
    FROM dated
)
SELECT * FROM warned WHERE len(warnings) > 0
