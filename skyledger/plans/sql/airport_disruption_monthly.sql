-- Per airport and month: the share of delayed or cancelled bookings, the month before, and the rank.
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
airports AS (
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
)
SELECT * FROM silver_a
),
shares AS (
    SELECT airport_name, CAST(date_trunc('month', departure_date) AS DATE) AS month, continent, count(*) AS bookings,
           count(*) FILTER (lower(trim(flight_status, ' ')) IN ('delayed', 'cancelled')) AS disrupted,
           count(*) FILTER (lower(trim(flight_status, ' ')) IN ('delayed', 'cancelled')) / count(*) AS disrupted_share
    FROM bookings JOIN airports USING (airport_name)
    WHERE departure_date IS NOT NULL GROUP BY ALL
)
SELECT s.*, p.disrupted_share AS previous_share,
       rank() OVER (PARTITION BY s.continent, s.month ORDER BY s.disrupted_share DESC) AS continent_rank
FROM shares s LEFT JOIN shares p
  ON p.airport_name = s.airport_name AND p.month = CAST(s.month - INTERVAL 1 MONTH AS DATE)
