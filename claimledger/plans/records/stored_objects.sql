-- The files of the record store that hold one complete JSON object.
SELECT *
FROM (SELECT path, TRY_CAST(content AS JSON) AS record FROM record_files)
WHERE json_type(record) = 'OBJECT'
