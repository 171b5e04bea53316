-- Passengers whose delivered attributes disagree between lines.
WITH accepted AS (
    SELECT f.* EXCLUDE (age),
           CASE WHEN regexp_full_match(f.age, '-?[0-9]+') THEN TRY_CAST(f.age AS BIGINT) END AS age
    FROM booking_feed f
    WHERE f.age IS NULL OR f.age = ''
       OR (regexp_full_match(f.age, '-?[0-9]+') AND TRY_CAST(f.age AS BIGINT) IS NOT NULL)
),
d AS (
    SELECT passenger_id, count(*) AS lines,
           count(DISTINCT first_name) + max(CASE WHEN first_name IS NULL THEN 1 ELSE 0 END) AS first_names,
           count(DISTINCT last_name) + max(CASE WHEN last_name IS NULL THEN 1 ELSE 0 END) AS last_names,
           count(DISTINCT gender) + max(CASE WHEN gender IS NULL THEN 1 ELSE 0 END) AS genders,
           count(DISTINCT age) + max(CASE WHEN age IS NULL THEN 1 ELSE 0 END) AS ages,
           count(DISTINCT nationality) + max(CASE WHEN nationality IS NULL THEN 1 ELSE 0 END) AS nationalities
    FROM accepted WHERE passenger_id IS NOT NULL GROUP BY passenger_id
)
SELECT * FROM d WHERE first_names > 1 OR last_names > 1 OR genders > 1 OR ages > 1 OR nationalities > 1
