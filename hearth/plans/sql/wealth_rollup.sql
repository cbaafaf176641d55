-- Stock value per month rolled up to state, county and metro.
SELECT 'state' AS level, date, state, NULL::VARCHAR AS county, NULL::VARCHAR AS metro,
       sum(avm_sf) AS avm_sf, sum(avm_mf) AS avm_mf, sum(avm_tot) AS avm_tot, count(*) AS row_count
FROM value_stock WHERE state IS NOT NULL GROUP BY date, state
UNION ALL
SELECT 'county', date, state, county, NULL, sum(avm_sf), sum(avm_mf), sum(avm_tot), count(*)
FROM value_stock WHERE state IS NOT NULL AND county IS NOT NULL GROUP BY date, state, county
UNION ALL
SELECT 'metro', date, NULL, NULL, metro, sum(avm_sf), sum(avm_mf), sum(avm_tot), count(*)
FROM value_stock WHERE metro IS NOT NULL GROUP BY date, metro
