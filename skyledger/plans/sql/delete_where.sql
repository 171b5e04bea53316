-- Silver passengers after deleting the German ones; NULL nationality stays.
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
silver_p AS (
    SELECT passenger_id, v.first_name, v.last_name, v.gender, v.age, v.nationality
    FROM (SELECT passenger_id,
                 arg_max(struct_pack(first_name, last_name, gender, age, nationality),
                         (load_seq, line_no)) AS v
          FROM rows WHERE passenger_id IS NOT NULL GROUP BY passenger_id)
)
SELECT * FROM silver_p WHERE nationality IS DISTINCT FROM 'Germany'
