-- Per file and airport: bookings that depart before the day their file first landed.
WITH bookings AS (
WITH accepted AS (
    SELECT f.* EXCLUDE (age),
           CASE WHEN regexp_full_match(f.age, '-?[0-9]+') THEN TRY_CAST(f.age AS BIGINT) END AS age
    FROM booking_feed f
    WHERE f.age IS NULL OR f.age = ''
       OR (regexp_full_match(f.age, '-?[0-9]+') AND TRY_CAST(f.age AS BIGINT) IS NOT NULL)
)
SELECT file_name, line_no, passenger_id, airport_name,
    CASE
        WHEN regexp_full_match(trim(departure_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(trim(departure_date), '%m/%d/%Y') AS DATE)
        WHEN regexp_full_match(trim(departure_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN CAST(try_strptime(trim(departure_date), '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match(trim(departure_date), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
            THEN CAST(try_strptime(trim(departure_date), '%d-%b-%Y') AS DATE)
    END AS departure_date,
    flight_status, ticket_type
FROM accepted WHERE passenger_id IS NOT NULL AND airport_name IS NOT NULL
),
landed AS (SELECT file_name, CAST(min(landed_at) AS DATE) AS landed FROM stage_files GROUP BY file_name)
SELECT file_name, airport_name, count(*) AS bookings, count(*) FILTER (departure_date < landed) AS late_bookings,
       max(date_diff('day', departure_date, landed)) AS max_days_late
FROM bookings JOIN landed USING (file_name)
GROUP BY file_name, airport_name HAVING count(*) FILTER (departure_date < landed) > 0
