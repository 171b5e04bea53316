-- Metrics merged with plain equality, one run per file.
WITH accepted AS (
    SELECT f.* EXCLUDE (age),
           CASE WHEN regexp_full_match(f.age, '-?[0-9]+') THEN TRY_CAST(f.age AS BIGINT) END AS age
    FROM booking_feed f
    WHERE f.age IS NULL OR f.age = ''
       OR (regexp_full_match(f.age, '-?[0-9]+') AND TRY_CAST(f.age AS BIGINT) IS NOT NULL)
),
plan AS (
    SELECT file_name, min(landed_at) AS first_landed_at, count(*) AS uploads,
           row_number() OVER (ORDER BY min(landed_at), file_name) AS load_seq
    FROM stage_files GROUP BY file_name
),
fact AS (
    SELECT a.*, p.load_seq, CASE
        WHEN regexp_full_match(trim(a.departure_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(trim(a.departure_date), '%m/%d/%Y') AS DATE)
        WHEN regexp_full_match(trim(a.departure_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN CAST(try_strptime(trim(a.departure_date), '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match(trim(a.departure_date), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
            THEN CAST(try_strptime(trim(a.departure_date), '%d-%b-%Y') AS DATE)
    END AS dep_date
    FROM accepted a JOIN plan p USING (file_name)
    WHERE a.passenger_id IS NOT NULL AND a.airport_name IS NOT NULL
),
per_run AS (
    SELECT r.load_seq AS run_seq, r.file_name AS run_file, f.dep_date, f.flight_status, f.ticket_type,
           count(*) AS total_bookings
    FROM plan r JOIN fact f ON f.load_seq <= r.load_seq
    GROUP BY ALL
),
last_run AS (SELECT max(load_seq) AS s FROM plan)
SELECT dep_date AS departure_date, flight_status, ticket_type, total_bookings, run_file
FROM per_run
WHERE dep_date IS NULL OR flight_status IS NULL OR ticket_type IS NULL
   OR run_seq = (SELECT s FROM last_run)
