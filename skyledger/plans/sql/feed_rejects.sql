-- Lines whose age does not type as BIGINT, with the offending text.
SELECT file_name, line_no, age AS raw_age
FROM booking_feed
WHERE NOT (age IS NULL OR age = ''
           OR (regexp_full_match(age, '-?[0-9]+') AND TRY_CAST(age AS BIGINT) IS NOT NULL))
