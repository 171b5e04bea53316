-- Statements per day, role and status, with their durations.
SELECT CAST(start_time AS DATE) AS activity_date, role_name, execution_status,
       count(*) AS statements, count(end_time) AS timed_statements,
       sum(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS total_seconds,
       max(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS max_seconds
FROM statement_history GROUP BY ALL
