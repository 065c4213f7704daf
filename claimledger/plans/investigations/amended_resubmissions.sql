-- uses: version_pairs
SELECT submission_id, other_id AS earlier_id, count(*) OVER (PARTITION BY submission_id) AS matches,
       changed_field, amount_change
FROM version_pairs
WHERE other_is_earlier
QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY other_time, other_id) = 1
