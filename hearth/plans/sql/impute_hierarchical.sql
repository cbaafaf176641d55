-- Observed rows plus empty grid cells filled from the county mean, else the state mean.
WITH p AS (SELECT * FROM attach_units_nearest),
obs AS (SELECT * FROM p WHERE value IS NOT NULL AND NOT isnan(value)),
grid AS (
    SELECT d.date, i.indicator_id, z.zip_code
    FROM (SELECT DISTINCT date FROM p WHERE date IS NOT NULL) d
    CROSS JOIN (SELECT DISTINCT indicator_id FROM p WHERE indicator_id IS NOT NULL) i
    CROSS JOIN (SELECT DISTINCT zip_code FROM p WHERE zip_code IS NOT NULL) z
),
missing AS (
    SELECT g.* FROM grid g
    WHERE NOT EXISTS (SELECT 1 FROM obs WHERE obs.date = g.date AND obs.indicator_id = g.indicator_id
                                           AND obs.zip_code = g.zip_code)
),
newest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY zip_code ORDER BY date DESC NULLS LAST, indicator_id, region_id) AS rn
        FROM p
    ) WHERE rn = 1
),
cm AS (SELECT date, indicator_id, state, county, avg(value) AS m FROM obs
       WHERE state IS NOT NULL AND county IS NOT NULL GROUP BY date, indicator_id, state, county),
sm AS (SELECT date, indicator_id, state, avg(value) AS m FROM obs WHERE state IS NOT NULL GROUP BY date, indicator_id, state),
filled AS (
    SELECT m.indicator_id, n.region_id, m.date, coalesce(cm.m, sm.m) AS value, n.metro, n.metro_state, n.region_type,
           n.size_rank, m.zip_code, n.state, n.county, n.city, n.RUCA1, n.units_sf, n.units_mf,
           CASE WHEN cm.m IS NOT NULL THEN 'county' WHEN sm.m IS NOT NULL THEN 'state' END AS imputed_from
    FROM missing m JOIN newest n ON m.zip_code = n.zip_code
    LEFT JOIN cm ON cm.date = m.date AND cm.indicator_id = m.indicator_id AND cm.state = n.state AND cm.county = n.county
    LEFT JOIN sm ON sm.date = m.date AND sm.indicator_id = m.indicator_id AND sm.state = n.state
    WHERE n.state IS NOT NULL
)
SELECT indicator_id, region_id, date, value, metro, metro_state, region_type, size_rank, zip_code, state, county,
       city, RUCA1, units_sf, units_mf, 'observed' AS imputed_from
FROM obs
UNION ALL
SELECT * FROM filled WHERE value IS NOT NULL
