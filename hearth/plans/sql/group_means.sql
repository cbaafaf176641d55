-- Mean observed value per date and indicator within each county and each state.
WITH o AS (SELECT * FROM attach_units_nearest WHERE value IS NOT NULL AND NOT isnan(value))
SELECT 'county' AS level, date, indicator_id, state, county, avg(value) AS mean_value, count(*) AS n
FROM o WHERE state IS NOT NULL AND county IS NOT NULL GROUP BY date, indicator_id, state, county
UNION ALL
SELECT 'state', date, indicator_id, state, NULL, avg(value), count(*)
FROM o WHERE state IS NOT NULL GROUP BY date, indicator_id, state
