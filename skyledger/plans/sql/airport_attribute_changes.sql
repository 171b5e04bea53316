-- Airports whose country or continent changed with a delivery.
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
last_per_file AS (
    SELECT airport_name, file_name, load_seq, v.country_code, v.country_name, v.continent
    FROM (SELECT airport_name, file_name, load_seq,
                 arg_max(struct_pack(country_code := airport_country_code, country_name,
                                     continent := airport_continent), line_no) AS v
          FROM rows WHERE airport_name IS NOT NULL GROUP BY airport_name, file_name, load_seq)
),
prev AS (
    SELECT *, lag(load_seq) OVER w AS prev_seq, lag(country_code) OVER w AS p_code,
           lag(country_name) OVER w AS p_country, lag(continent) OVER w AS p_continent
    FROM last_per_file WINDOW w AS (PARTITION BY airport_name ORDER BY load_seq)
)
SELECT file_name, airport_name, p_country AS old_country_name, country_name AS new_country_name,
       p_continent AS old_continent, continent AS new_continent
FROM prev
WHERE prev_seq IS NOT NULL
  AND (country_code IS DISTINCT FROM p_code OR country_name IS DISTINCT FROM p_country
       OR continent IS DISTINCT FROM p_continent)
