-- Per file and entity: keys new to silver and keys matched.
WITH accepted AS (
    SELECT f.* EXCLUDE (age),
           CASE WHEN regexp_full_match(f.age, '-?[0-9]+') THEN TRY_CAST(f.age AS BIGINT) END AS age
    FROM booking_feed f
    WHERE f.age IS NULL OR f.age = ''
       OR (regexp_full_match(f.age, '-?[0-9]+') AND TRY_CAST(f.age AS BIGINT) IS NOT NULL)
),
plan AS (
    SELECT file_name, min(landed_at) AS first_landed_at, count(*) AS uploads,
           row_number() OVER (ORDER BY min(landed_at), file_name) AS load_seq
    FROM stage_files GROUP BY file_name
),
rows AS (
    SELECT a.*, p.load_seq FROM accepted a JOIN plan p USING (file_name)
),
keys AS (
    SELECT DISTINCT 'passengers' AS entity, passenger_id AS k, file_name, load_seq FROM rows
    WHERE passenger_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'airports', airport_name, file_name, load_seq FROM rows WHERE airport_name IS NOT NULL
),
firsts AS (SELECT entity, k, min(load_seq) AS first_seq FROM keys GROUP BY entity, k),
counted AS (
    SELECT file_name, entity, count(*) FILTER (WHERE load_seq = first_seq) AS inserted,
           count(*) FILTER (WHERE load_seq > first_seq) AS matched
    FROM keys JOIN firsts USING (entity, k) GROUP BY file_name, entity
)
SELECT p.file_name, e.entity, coalesce(c.inserted, 0) AS inserted, coalesce(c.matched, 0) AS matched,
       coalesce(c.inserted, 0) + coalesce(c.matched, 0) AS rows_affected
FROM plan p CROSS JOIN (SELECT 'passengers' AS entity UNION ALL SELECT 'airports') e
LEFT JOIN counted c ON c.file_name = p.file_name AND c.entity = e.entity
