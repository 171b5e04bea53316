-- Silver bookings with the passenger's name and nationality as valid at midnight of departure.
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
FROM accepted WHERE passenger_id IS NOT NULL
),
versions AS (
WITH log AS (SELECT DISTINCT * FROM passenger_log),
deltas AS (
    SELECT passenger_id, first_name, last_name, gender, age, nationality, committed_at,
           sum(CASE WHEN change_action = 'INSERT' THEN 1 ELSE -1 END) AS d
    FROM log GROUP BY ALL
),
running AS (
    SELECT *, sum(d) OVER (PARTITION BY passenger_id, first_name, last_name, gender, age, nationality
                           ORDER BY committed_at) > 0 AS present
    FROM deltas
),
appeared AS (
    SELECT * FROM running
    QUALIFY present AND NOT coalesce(lag(present) OVER (
        PARTITION BY passenger_id, first_name, last_name, gender, age, nationality
        ORDER BY committed_at), FALSE)
),
stated AS (
    SELECT passenger_id, committed_at AS valid_from, first_name || ' ' || last_name AS full_name, nationality
    FROM appeared
    QUALIFY row_number() OVER (PARTITION BY passenger_id, committed_at
                               ORDER BY full_name DESC NULLS LAST, nationality DESC NULLS LAST) = 1
),
opened AS (
    SELECT * FROM stated
    WINDOW w AS (PARTITION BY passenger_id ORDER BY valid_from)
    QUALIFY lag(valid_from) OVER w IS NULL OR lag(full_name) OVER w IS DISTINCT FROM full_name
         OR lag(nationality) OVER w IS DISTINCT FROM nationality
),
closed AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY passenger_id ORDER BY valid_from) AS valid_to FROM opened
)
SELECT row_number() OVER (ORDER BY passenger_id, valid_from) AS version_key, passenger_id, full_name,
       nationality, valid_from, valid_to, valid_to IS NULL AS is_current
FROM closed
)
SELECT b.file_name, b.line_no, b.passenger_id, b.departure_date, b.flight_status, b.ticket_type,
       v.full_name, v.nationality, v.valid_from
FROM bookings b LEFT JOIN versions v
  ON v.passenger_id = b.passenger_id AND v.valid_from <= CAST(b.departure_date AS TIMESTAMP)
 AND (v.valid_to IS NULL OR v.valid_to > CAST(b.departure_date AS TIMESTAMP))
