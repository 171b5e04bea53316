-- Roles that reached a booking table by its own name, comments and strings aside.
WITH code AS (
  SELECT role_name, session_id, start_time,
         translate(regexp_replace(query_text, '--[^\n]*|/\*(?s:.*?)(?:\*/|\z)|''(?:[^'']|'''')*(?:''|\z)', ' ', 'g'),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS code
  FROM statement_history
  WHERE execution_status = 'SUCCESS' AND role_name IS DISTINCT FROM 'ACCOUNTADMIN')
SELECT role_name, table_name, count(*) AS statements, count(DISTINCT session_id) AS sessions,
       min(start_time) AS first_start, max(start_time) AS last_start
FROM code, (VALUES ('raw.raw_airline_data'), ('staging.staging_flight_bookings'), ('core.fact_bookings'),
                   ('core.dev_fact_bookings')) t(table_name)
WHERE regexp_matches(code, '(^|[^a-z0-9_$])' || replace(table_name, '.', '[.]') || '($|[^a-z0-9_$])')
GROUP BY ALL
