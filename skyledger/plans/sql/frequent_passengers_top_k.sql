-- Passenger ids whose booking count ranks in the top 10, ties kept.
WITH accepted AS (
    SELECT f.* EXCLUDE (age),
           CASE WHEN regexp_full_match(f.age, '-?[0-9]+') THEN TRY_CAST(f.age AS BIGINT) END AS age
    FROM booking_feed f
    WHERE f.age IS NULL OR f.age = ''
       OR (regexp_full_match(f.age, '-?[0-9]+') AND TRY_CAST(f.age AS BIGINT) IS NOT NULL)
),
c AS (
    SELECT passenger_id, count(*) AS bookings FROM accepted WHERE passenger_id IS NOT NULL GROUP BY ALL
),
r AS (SELECT *, CAST(rank() OVER (ORDER BY bookings DESC) AS INTEGER) AS booking_rank FROM c)
SELECT * FROM r WHERE booking_rank <= 10
