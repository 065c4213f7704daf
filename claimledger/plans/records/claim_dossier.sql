-- uses: processed_claims, lineage_trace
WITH wanted AS (
    SELECT unnest(['bronze', 'silver', 'gold']) AS layer, unnest([bronze_path, silver_path, gold_path]) AS path,
           surrogate_key, source_path
    FROM lineage_trace
    WHERE gold_path = (SELECT path FROM processed_claims WHERE position = 1)
)
SELECT layer, wanted.path,
       CASE WHEN o.path IS NOT NULL THEN 'ok' WHEN f.path IS NOT NULL THEN 'corrupt' ELSE 'missing' END AS state,
       if(o.path IS NOT NULL, f.content, NULL) AS record, surrogate_key, source_path
FROM wanted
LEFT JOIN record_files f ON f.path = wanted.path
LEFT JOIN stored_objects o ON o.path = wanted.path
