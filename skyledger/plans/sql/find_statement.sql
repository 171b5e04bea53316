-- The newest statement matching the delete pattern, ignoring case.
SELECT query_id, query_text, start_time FROM statement_history
WHERE query_text ILIKE '%DELETE FROM staging.staging_passengers%'
ORDER BY start_time DESC, query_id DESC LIMIT 1
