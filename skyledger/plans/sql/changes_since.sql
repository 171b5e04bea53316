-- Net changes after 2024-04-01 up to the last commit.
WITH log AS (SELECT DISTINCT * FROM passenger_log)
SELECT passenger_id, first_name, last_name, gender, age, nationality, CASE WHEN n > 0 THEN 'INSERT' ELSE 'DELETE' END AS change_action,
       abs(n) AS change_count
FROM (SELECT passenger_id, first_name, last_name, gender, age, nationality, sum(CASE WHEN change_action = 'INSERT' THEN 1 ELSE -1 END) AS n
      FROM log WHERE committed_at > TIMESTAMP '2024-04-01 00:00:00' GROUP BY ALL)
WHERE n <> 0
