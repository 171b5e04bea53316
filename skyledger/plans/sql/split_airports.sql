-- Airport attributes of every accepted line.
WITH accepted AS (
    SELECT f.* EXCLUDE (age),
           CASE WHEN regexp_full_match(f.age, '-?[0-9]+') THEN TRY_CAST(f.age AS BIGINT) END AS age
    FROM booking_feed f
    WHERE f.age IS NULL OR f.age = ''
       OR (regexp_full_match(f.age, '-?[0-9]+') AND TRY_CAST(f.age AS BIGINT) IS NOT NULL)
)
SELECT file_name, line_no, airport_name, airport_country_code AS country_code, country_name,
       airport_continent AS continent
FROM accepted
