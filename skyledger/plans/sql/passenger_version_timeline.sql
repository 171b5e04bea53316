-- Each passenger row version with when it appeared and stopped.
WITH log AS (SELECT DISTINCT * FROM passenger_log),
deltas AS (
    SELECT passenger_id, first_name, last_name, gender, age, nationality, committed_at, sum(CASE WHEN change_action = 'INSERT' THEN 1 ELSE -1 END) AS d
    FROM log GROUP BY ALL
),
times AS (SELECT DISTINCT committed_at FROM log),
running AS (
    SELECT *, sum(d) OVER (PARTITION BY passenger_id, first_name, last_name, gender, age, nationality ORDER BY committed_at) > 0 AS present
    FROM deltas
),
flips AS (
    SELECT *, coalesce(lag(present) OVER (PARTITION BY passenger_id, first_name, last_name, gender, age, nationality ORDER BY committed_at), FALSE) AS was
    FROM running
),
edges AS (
    SELECT *, lead(committed_at) OVER (PARTITION BY passenger_id, first_name, last_name, gender, age, nationality ORDER BY committed_at) AS next_flip
    FROM flips WHERE present <> was
)
SELECT passenger_id, first_name, last_name, gender, age, nationality, committed_at AS valid_from, next_flip AS valid_to
FROM edges WHERE present
