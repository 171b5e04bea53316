-- Per landed file: lines, rejects and accepted lines missing a key or a date.
WITH plan AS (
    SELECT file_name, min(landed_at) AS first_landed_at, count(*) AS uploads,
           row_number() OVER (ORDER BY min(landed_at), file_name) AS load_seq
    FROM stage_files GROUP BY file_name
),
accepted AS (
    SELECT f.* EXCLUDE (age),
           CASE WHEN regexp_full_match(f.age, '-?[0-9]+') THEN TRY_CAST(f.age AS BIGINT) END AS age
    FROM booking_feed f
    WHERE f.age IS NULL OR f.age = ''
       OR (regexp_full_match(f.age, '-?[0-9]+') AND TRY_CAST(f.age AS BIGINT) IS NOT NULL)
),
per_file AS (
    SELECT file_name, count(*) AS data_rows FROM booking_feed GROUP BY file_name
),
acc AS (
    SELECT file_name, count(*) AS accepted_rows,
           count(*) FILTER (WHERE passenger_id IS NULL) AS no_passenger_rows,
           count(*) FILTER (WHERE airport_name IS NULL) AS no_airport_rows,
           count(*) FILTER (WHERE (CASE
        WHEN regexp_full_match(trim(departure_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(trim(departure_date), '%m/%d/%Y') AS DATE)
        WHEN regexp_full_match(trim(departure_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN CAST(try_strptime(trim(departure_date), '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match(trim(departure_date), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
            THEN CAST(try_strptime(trim(departure_date), '%d-%b-%Y') AS DATE)
    END) IS NULL) AS null_date_rows
    FROM accepted GROUP BY file_name
)
SELECT p.file_name, coalesce(f.data_rows, 0) AS data_rows,
       coalesce(f.data_rows, 0) - coalesce(a.accepted_rows, 0) AS rejected_rows,
       coalesce(a.no_passenger_rows, 0) AS no_passenger_rows,
       coalesce(a.no_airport_rows, 0) AS no_airport_rows,
       coalesce(a.null_date_rows, 0) AS null_date_rows
FROM plan p LEFT JOIN per_file f USING (file_name) LEFT JOIN acc a USING (file_name)
