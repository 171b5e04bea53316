-- Recovery from the last bad delete: only the missing rows come back.
WITH log AS (SELECT DISTINCT * FROM passenger_log),
q AS (
    SELECT query_id, start_time FROM statement_history
    WHERE execution_status = 'SUCCESS' AND lower(query_text) LIKE 'delete%'
      AND contains(lower(query_text), 'staging.staging_passengers')
    ORDER BY start_time DESC, query_id DESC LIMIT 1
),
before AS (
    SELECT passenger_id, first_name, last_name, gender, age, nationality, sum(CASE WHEN change_action = 'INSERT' THEN 1 ELSE -1 END) AS copies
    FROM log WHERE committed_at < (SELECT start_time FROM q)
    GROUP BY ALL HAVING sum(CASE WHEN change_action = 'INSERT' THEN 1 ELSE -1 END) > 0
),
after AS (
    SELECT passenger_id, first_name, last_name, gender, age, nationality, sum(CASE WHEN change_action = 'INSERT' THEN 1 ELSE -1 END) AS copies
    FROM log WHERE committed_at <= (SELECT max(committed_at) FROM log WHERE query_id = (SELECT query_id FROM q))
    GROUP BY ALL HAVING sum(CASE WHEN change_action = 'INSERT' THEN 1 ELSE -1 END) > 0
)
SELECT * FROM after
UNION ALL
SELECT * FROM before b WHERE NOT EXISTS (SELECT 1 FROM after a WHERE a.passenger_id = b.passenger_id)
