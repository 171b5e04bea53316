-- The status text of a silver run over everything.
WITH accepted AS (
    SELECT f.* EXCLUDE (age),
           CASE WHEN regexp_full_match(f.age, '-?[0-9]+') THEN TRY_CAST(f.age AS BIGINT) END AS age
    FROM booking_feed f
    WHERE f.age IS NULL OR f.age = ''
       OR (regexp_full_match(f.age, '-?[0-9]+') AND TRY_CAST(f.age AS BIGINT) IS NOT NULL)
)
SELECT 'Silver OK — passengers: ' || (SELECT count(DISTINCT passenger_id) FROM accepted)
       || ', airports: ' || (SELECT count(DISTINCT airport_name) FROM accepted)
       || ', bookings: ' || (SELECT count(*) FROM accepted WHERE passenger_id IS NOT NULL) AS message
