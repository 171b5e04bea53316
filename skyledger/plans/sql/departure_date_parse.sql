-- Each distinct departure-date text and its lenient parse.
SELECT raw_text, CASE
        WHEN regexp_full_match(trim(raw_text), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(trim(raw_text), '%m/%d/%Y') AS DATE)
        WHEN regexp_full_match(trim(raw_text), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN CAST(try_strptime(trim(raw_text), '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match(trim(raw_text), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
            THEN CAST(try_strptime(trim(raw_text), '%d-%b-%Y') AS DATE)
    END AS parsed
FROM (SELECT DISTINCT departure_date AS raw_text FROM booking_feed WHERE departure_date IS NOT NULL)
