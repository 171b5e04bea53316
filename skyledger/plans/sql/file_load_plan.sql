-- Each landed file with its load position, uploads and data lines.
WITH plan AS (
    SELECT file_name, min(landed_at) AS first_landed_at, count(*) AS uploads,
           row_number() OVER (ORDER BY min(landed_at), file_name) AS load_seq
    FROM stage_files GROUP BY file_name
)
SELECT p.file_name, p.load_seq, p.first_landed_at, p.uploads,
       coalesce((SELECT count(*) FROM booking_feed f WHERE f.file_name = p.file_name), 0) AS data_rows
FROM plan p
