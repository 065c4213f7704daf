-- uses: gold_records
SELECT path, row_number() OVER (ORDER BY processed_time DESC NULLS LAST, path DESC) AS position,
       * EXCLUDE (path)
FROM gold_records
