-- Delivered lines repeated exactly, with their first occurrence.
WITH plan AS (
    SELECT file_name, min(landed_at) AS first_landed_at, count(*) AS uploads,
           row_number() OVER (ORDER BY min(landed_at), file_name) AS load_seq
    FROM stage_files GROUP BY file_name
)
SELECT arg_min(f.file_name, (p.load_seq, f.line_no)) AS first_file,
       arg_min(f.line_no, (p.load_seq, f.line_no)) AS first_line,
       count(*) AS copies, count(DISTINCT f.file_name) AS files
FROM booking_feed f JOIN plan p USING (file_name)
GROUP BY f.unnamed_col, f.passenger_id, f.first_name, f.last_name, f.gender, f.age, f.nationality,
         f.airport_name, f.airport_country_code, f.country_name, f.airport_continent, f.continents,
         f.departure_date, f.arrival_airport, f.pilot_name, f.flight_status, f.ticket_type,
         f.passenger_status
HAVING count(*) >= 2
