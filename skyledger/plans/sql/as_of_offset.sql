-- The passenger table an hour before its last commit.
WITH log AS (SELECT DISTINCT * FROM passenger_log),
s AS (
    SELECT passenger_id, first_name, last_name, gender, age, nationality, sum(CASE WHEN change_action = 'INSERT' THEN 1 ELSE -1 END) AS copies
    FROM log WHERE committed_at <= (SELECT max(committed_at) FROM log) - INTERVAL 3600 SECOND
    GROUP BY ALL HAVING sum(CASE WHEN change_action = 'INSERT' THEN 1 ELSE -1 END) > 0
)
SELECT * FROM s
