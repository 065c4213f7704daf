-- uses: lenient_silver, stored_objects
SELECT submission_id, surrogate_key,
       key_text <> '||||||' AND coalesce(surrogate_key IN (
           SELECT record ->> 'surrogate_key' FROM stored_objects WHERE path LIKE 'silver/%.json'
       ), false) AS seen_before
FROM lenient_silver
WHERE origin = 'texts'
