-- The inserted side of net changes after 2024-04-01.
WITH log AS (SELECT DISTINCT * FROM passenger_log)
SELECT passenger_id, first_name, last_name, gender, age, nationality, n AS copies
FROM (SELECT passenger_id, first_name, last_name, gender, age, nationality, sum(CASE WHEN change_action = 'INSERT' THEN 1 ELSE -1 END) AS n
      FROM log WHERE committed_at > TIMESTAMP '2024-04-01 00:00:00' GROUP BY ALL)
WHERE n > 0
