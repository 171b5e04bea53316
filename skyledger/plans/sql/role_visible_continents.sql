-- Per role, the silver-airport continents it may see.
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
silver_a AS (
    SELECT airport_name, v.country_code, v.country_name, v.continent
    FROM (SELECT airport_name,
                 arg_max(struct_pack(country_code := airport_country_code, country_name,
                                     continent := airport_continent), (load_seq, line_no)) AS v
          FROM rows WHERE airport_name IS NOT NULL GROUP BY airport_name)
),
roles AS (
    SELECT DISTINCT role_name FROM role_grants WHERE role_name IS NOT NULL
    UNION SELECT 'ACCOUNTADMIN' UNION SELECT 'GUEST'
),
continents AS (SELECT DISTINCT continent FROM silver_a WHERE continent IS NOT NULL),
visible AS (
    SELECT DISTINCT r.role_name, c.continent FROM roles r
    JOIN continents c ON r.role_name = 'ACCOUNTADMIN'
       OR EXISTS (SELECT 1 FROM role_grants g
                  WHERE g.role_name = r.role_name AND g.continent_access = c.continent)
)
SELECT role_name, continent FROM visible
