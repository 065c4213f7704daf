-- uses: policies_by_key, prepared_changes
WITH winners AS (
    SELECT p.row_no, c.* EXCLUDE (change_seq, changed_time),
           if(p.row_no IS NULL, 'inserted', 'replaced') AS action, change_seq
    FROM prepared_changes c
    LEFT JOIN policies_by_key p ON p.reference_no = c.reference_no
    QUALIFY row_number() OVER (PARTITION BY c.reference_no ORDER BY change_seq DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT *, 'kept', NULL FROM reference_policies ANTI JOIN winners USING (row_no)
