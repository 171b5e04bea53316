-- Daily counts that change when known statuses and ticket types are written alike.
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
names(name) AS (VALUES ('On Time'), ('Delayed'), ('Cancelled'), ('Economy'), ('Business'), ('First')),
both_rules AS (
    SELECT departure_date, flight_status, ticket_type, 1 AS old, 0 AS new FROM bookings
    UNION ALL
    SELECT departure_date, coalesce(s.name, flight_status), coalesce(t.name, ticket_type), 0, 1
    FROM bookings
    LEFT JOIN names s ON lower(trim(flight_status, ' ')) = lower(s.name)
    LEFT JOIN names t ON lower(trim(ticket_type, ' ')) = lower(t.name)
)
SELECT departure_date, flight_status, ticket_type, CAST(sum(old) AS BIGINT) AS bookings_before,
       CAST(sum(new) AS BIGINT) AS bookings_after
FROM both_rules GROUP BY departure_date, flight_status, ticket_type
HAVING sum(old) <> sum(new)
