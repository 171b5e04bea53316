-- Daily counts per continent, status and ticket type for the administrator.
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
rows AS (
    SELECT a.*, p.load_seq FROM accepted a JOIN plan p USING (file_name)
),
silver_a AS (
    SELECT airport_name, v.country_code, v.country_name, v.continent
    FROM (SELECT airport_name,
                 arg_max(struct_pack(country_code := airport_country_code, country_name,
                                     continent := airport_continent), (load_seq, line_no)) AS v
          FROM rows WHERE airport_name IS NOT NULL GROUP BY airport_name)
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
SELECT s.continent, f.dep_date AS departure_date, f.flight_status, f.ticket_type,
       count(*) AS total_bookings
FROM fact f JOIN silver_a s USING (airport_name) GROUP BY ALL
