-- uses: stored_objects
WITH named AS (
    SELECT regexp_extract(
               path, '^(?:bronze/claim_raw|silver/claim_clean|gold/claim_report)_([0-9_]+)\.json$', 1) AS stamp,
           path, if(record IS NULL, 'corrupt', 'ok') AS state
    FROM record_files
    LEFT JOIN stored_objects USING (path)
), states AS (
    SELECT stamp,
           coalesce(max(state) FILTER (path LIKE 'bronze/%'), 'missing') AS bronze_state,
           coalesce(max(state) FILTER (path LIKE 'silver/%'), 'missing') AS silver_state,
           coalesce(max(state) FILTER (path LIKE 'gold/%'), 'missing') AS gold_state
    FROM named
    WHERE stamp <> ''
    GROUP BY stamp
)
SELECT *, CASE WHEN bronze_state <> 'ok' THEN 'source'
               WHEN silver_state <> 'ok' THEN 'bronze'
               WHEN gold_state <> 'ok' THEN 'silver' END AS rebuild_from
FROM states
WHERE rebuild_from IS NOT NULL
