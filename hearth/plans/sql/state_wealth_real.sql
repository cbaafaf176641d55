-- Constant-dollar own-use value per state and month from observed rows only.
WITH s AS (SELECT DISTINCT date AS idate, "index" AS ix FROM price_index_series),
p AS (
    SELECT a.*,
           (SELECT max(idate) FROM s WHERE s.idate <= a.date) AS prev_d,
           (SELECT min(idate) FROM s WHERE s.idate > a.date) AS next_d
    FROM attach_units_nearest a WHERE a.value IS NOT NULL
),
c AS (
    SELECT p.*, p.value / NULLIF(s.ix / 100, 0) AS real_value
    FROM p LEFT JOIN s ON s.idate = CASE WHEN prev_d IS NULL THEN next_d WHEN next_d IS NULL THEN prev_d
                                         WHEN date - prev_d <= next_d - date THEN prev_d ELSE next_d END
),
v AS (
    SELECT state, date, zip_code,
           coalesce(CASE WHEN indicator_id = 'ZSFH' THEN real_value * units_sf END, 0) AS avm_sf,
           coalesce(CASE WHEN indicator_id = 'ZCON' THEN real_value * units_mf END, 0) AS avm_mf
    FROM c WHERE state IS NOT NULL
)
SELECT state, date, sum(avm_sf) AS avm_sf, sum(avm_mf) AS avm_mf, sum(avm_sf + avm_mf) AS avm_tot,
       count(DISTINCT zip_code) AS zip_count
FROM v GROUP BY state, date
