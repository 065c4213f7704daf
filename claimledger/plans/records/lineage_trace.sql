-- uses: gold_records, stored_objects
WITH pointers AS (
    SELECT path AS gold_path, surrogate_key, claim_status,
           'silver/' || silver_source_file AS silver_path,
           'bronze/' || replace(silver_source_file, 'claim_clean_', 'claim_raw_') AS bronze_path,
           'raw/' || original_pdf_source AS source_path
    FROM gold_records
)
SELECT pointers.*, s.path IS NOT NULL AS has_silver, b.path IS NOT NULL AS has_bronze,
       s.record ->> 'surrogate_key' AS silver_key,
       TRY_CAST(s.record ->> 'ingested_time' AS TIMESTAMP) AT TIME ZONE 'UTC' AS ingested_time,
       b.record ->> 'raw_text' AS raw_text
FROM pointers
LEFT JOIN stored_objects s ON s.path = silver_path
LEFT JOIN stored_objects b ON b.path = bronze_path
