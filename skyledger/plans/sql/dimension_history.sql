-- Every version of a passenger's name and nationality with the time it was valid.
WITH log AS (SELECT DISTINCT * FROM passenger_log),
deltas AS (
    SELECT passenger_id, first_name, last_name, gender, age, nationality, committed_at,
           sum(CASE WHEN change_action = 'INSERT' THEN 1 ELSE -1 END) AS d
    FROM log GROUP BY ALL
),
running AS (
    SELECT *, sum(d) OVER (PARTITION BY passenger_id, first_name, last_name, gender, age, nationality
                           ORDER BY committed_at) > 0 AS present
    FROM deltas
),
appeared AS (
    SELECT * FROM running
    QUALIFY present AND NOT coalesce(lag(present) OVER (
        PARTITION BY passenger_id, first_name, last_name, gender, age, nationality
        ORDER BY committed_at), FALSE)
),
stated AS (
    SELECT passenger_id, committed_at AS valid_from, first_name || ' ' || last_name AS full_name, nationality
    FROM appeared
    QUALIFY row_number() OVER (PARTITION BY passenger_id, committed_at
                               ORDER BY full_name DESC NULLS LAST, nationality DESC NULLS LAST) = 1
),
opened AS (
    SELECT * FROM stated
    WINDOW w AS (PARTITION BY passenger_id ORDER BY valid_from)
    QUALIFY lag(valid_from) OVER w IS NULL OR lag(full_name) OVER w IS DISTINCT FROM full_name
         OR lag(nationality) OVER w IS DISTINCT FROM nationality
),
closed AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY passenger_id ORDER BY valid_from) AS valid_to FROM opened
)
SELECT row_number() OVER (ORDER BY passenger_id, valid_from) AS version_key, passenger_id, full_name,
       nationality, valid_from, valid_to, valid_to IS NULL AS is_current
FROM closed
