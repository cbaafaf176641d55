WITH r AS (
  SELECT row_number() OVER () AS id, date, indicator_id, state, county, zip_code, value
  FROM attach_units_nearest WHERE state IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)),
g AS (
  SELECT r.id, avg(CASE WHEN o.county = r.county THEN o.value END) AS county_mean, avg(o.value) AS state_mean
  FROM r LEFT JOIN r o ON o.date IS NOT DISTINCT FROM r.date AND o.indicator_id = r.indicator_id AND o.state = r.state AND o.zip_code <> r.zip_code
  GROUP BY r.id),
s AS (
  SELECT r.indicator_id, r.state, r.value, coalesce(county_mean, state_mean) AS guess,
         CASE WHEN county_mean IS NOT NULL THEN 'county' WHEN state_mean IS NOT NULL THEN 'state' ELSE 'none' END AS level
  FROM r JOIN g ON r.id = g.id)
SELECT indicator_id, state, level, count(*) AS row_count, count(*) FILTER (guess IS NOT NULL AND value <> 0) AS scored,
       avg(abs(guess - value) / abs(value)) FILTER (value <> 0) AS mean_abs_error, avg(guess / value) FILTER (value <> 0) AS mean_ratio
FROM s GROUP BY ALL
