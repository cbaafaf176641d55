-- Panel rows with the own-use units of their ZIP's nearest vintage; rows without units dropped.
WITH u AS (
    SELECT zip_code, date AS udate, units_sf, units_mf FROM own_use_units WHERE date IS NOT NULL
), p AS (
    SELECT *, coalesce(date, DATE '2021-12-31') AS t FROM monthly_panel
), b AS (
    SELECT p.*,
           (SELECT max(udate) FROM u WHERE u.zip_code = p.zip_code AND u.udate <= p.t) AS prev_d,
           (SELECT min(udate) FROM u WHERE u.zip_code = p.zip_code AND u.udate > p.t) AS next_d
    FROM p
), c AS (
    SELECT *, CASE WHEN prev_d IS NULL THEN next_d WHEN next_d IS NULL THEN prev_d
                   WHEN t - prev_d <= next_d - t THEN prev_d ELSE next_d END AS pick
    FROM b
)
SELECT c.indicator_id, c.region_id, c.date, c.value, c.metro, c.metro_state, c.region_type, c.size_rank,
       c.zip_code, c.state, c.county, c.city, c.RUCA1, u.units_sf, u.units_mf
FROM c LEFT JOIN u ON u.zip_code = c.zip_code AND u.udate = c.pick
WHERE u.units_sf > 0 OR u.units_mf > 0
