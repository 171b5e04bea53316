-- Distinct passenger id, full name and nationality among inserted log rows.
SELECT DISTINCT passenger_id, first_name || ' ' || last_name AS full_name, nationality
FROM passenger_log WHERE change_action = 'INSERT'
