-- The smallest refresh stamp: the last run's clock.
SELECT max(first_landed) AS earliest_record
FROM (SELECT min(landed_at) AS first_landed FROM stage_files GROUP BY file_name)
