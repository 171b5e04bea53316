-- Bookings per departure date, status and ticket type over the fact.
WITH accepted AS (
    SELECT f.* EXCLUDE (age),
           CASE WHEN regexp_full_match(f.age, '-?[0-9]+') THEN TRY_CAST(f.age AS BIGINT) END AS age
    FROM booking_feed f
    WHERE f.age IS NULL OR f.age = ''
       OR (regexp_full_match(f.age, '-?[0-9]+') AND TRY_CAST(f.age AS BIGINT) IS NOT NULL)
),
fact AS (
    SELECT *, CASE
        WHEN regexp_full_match(trim(departure_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(trim(departure_date), '%m/%d/%Y') AS DATE)
        WHEN regexp_full_match(trim(departure_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN CAST(try_strptime(trim(departure_date), '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match(trim(departure_date), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
            THEN CAST(try_strptime(trim(departure_date), '%d-%b-%Y') AS DATE)
    END AS dep_date
    FROM accepted WHERE passenger_id IS NOT NULL AND airport_name IS NOT NULL
)
SELECT dep_date AS departure_date, flight_status, ticket_type, count(*) AS total_bookings
FROM fact GROUP BY ALL
