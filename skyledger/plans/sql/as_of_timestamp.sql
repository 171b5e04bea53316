-- The passenger table at 2024-07-01, from its change log.
WITH log AS (SELECT DISTINCT * FROM passenger_log),
s AS (
    SELECT passenger_id, first_name, last_name, gender, age, nationality, sum(CASE WHEN change_action = 'INSERT' THEN 1 ELSE -1 END) AS copies
    FROM log WHERE committed_at <= TIMESTAMP '2024-07-01 00:00:00'
    GROUP BY ALL HAVING sum(CASE WHEN change_action = 'INSERT' THEN 1 ELSE -1 END) > 0
)
SELECT * FROM s
