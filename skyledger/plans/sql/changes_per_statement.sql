-- Rows each statement inserted, deleted and updated.
WITH log AS (SELECT DISTINCT * FROM passenger_log)
SELECT l.query_id, any_value(s.start_time) AS start_time,
       count(*) FILTER (WHERE change_action = 'INSERT' AND NOT change_is_update) AS inserted,
       count(*) FILTER (WHERE change_action = 'DELETE' AND NOT change_is_update) AS deleted,
       count(*) FILTER (WHERE change_action = 'INSERT' AND change_is_update) AS updated
FROM log l LEFT JOIN statement_history s USING (query_id)
GROUP BY l.query_id
