-- Changes between the states at 2024-04-01 and 2024-10-01.
WITH log AS (SELECT DISTINCT * FROM passenger_log),
c AS (
    SELECT passenger_id, first_name, last_name, gender, age, nationality,
           greatest(sum(CASE WHEN committed_at <= TIMESTAMP '2024-10-01 00:00:00'
                             THEN CASE WHEN change_action = 'INSERT' THEN 1 ELSE -1 END ELSE 0 END), 0)
         - greatest(sum(CASE WHEN committed_at <= TIMESTAMP '2024-04-01 00:00:00'
                             THEN CASE WHEN change_action = 'INSERT' THEN 1 ELSE -1 END ELSE 0 END), 0) AS m
    FROM log GROUP BY ALL
)
SELECT passenger_id, first_name, last_name, gender, age, nationality, CASE WHEN m > 0 THEN 'INSERT' ELSE 'DELETE' END AS change_action,
       abs(m)::BIGINT AS change_count
FROM c WHERE m <> 0
