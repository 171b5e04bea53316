-- Each passenger of each file: new, changed or unchanged against silver before it.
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
    SELECT passenger_id, file_name, load_seq, v.first_name, v.last_name, v.gender, v.age, v.nationality
    FROM (SELECT passenger_id, file_name, load_seq,
                 arg_max(struct_pack(first_name, last_name, gender, age, nationality), line_no) AS v
          FROM rows WHERE passenger_id IS NOT NULL GROUP BY passenger_id, file_name, load_seq)
),
prev AS (
    SELECT *, lag(load_seq) OVER w AS prev_seq,
           lag(first_name) OVER w AS p_first, lag(last_name) OVER w AS p_last,
           lag(gender) OVER w AS p_gender, lag(age) OVER w AS p_age,
           lag(nationality) OVER w AS p_nat
    FROM last_per_file WINDOW w AS (PARTITION BY passenger_id ORDER BY load_seq)
)
SELECT file_name, passenger_id,
       CASE WHEN prev_seq IS NULL THEN 'inserted'
            WHEN first_name IS DISTINCT FROM p_first OR last_name IS DISTINCT FROM p_last
              OR gender IS DISTINCT FROM p_gender OR age IS DISTINCT FROM p_age
              OR nationality IS DISTINCT FROM p_nat THEN 'changed'
            ELSE 'unchanged' END AS outcome
FROM prev
