-- Per day with commits: rows inserted and deleted on balance, passengers first inserted, and all so far.
WITH net AS (
    SELECT CAST(committed_at AS DATE) AS run_date, passenger_id,
           sum(CASE WHEN change_action = 'INSERT' THEN 1 ELSE -1 END) AS n
    FROM (SELECT DISTINCT * FROM passenger_log)
    GROUP BY run_date, passenger_id, first_name, last_name, gender, age, nationality
),
first_seen AS (SELECT passenger_id, min(run_date) AS run_date FROM net WHERE n > 0 GROUP BY passenger_id),
runs AS (
    SELECT run_date, coalesce(sum(n) FILTER (n > 0), 0) AS inserted_rows,
           coalesce(-sum(n) FILTER (n < 0), 0) AS deleted_rows
    FROM net GROUP BY run_date
)
SELECT run_date, CAST(inserted_rows AS BIGINT) AS inserted_rows, CAST(deleted_rows AS BIGINT) AS deleted_rows,
       (SELECT count(*) FROM first_seen f WHERE f.run_date = r.run_date) AS new_passengers,
       (SELECT count(*) FROM first_seen f WHERE f.run_date <= r.run_date) AS dim_rows
FROM runs r
