-- Each state's monthly value split between single-family and multi-family.
SELECT state, date, sum(avm_sf) AS avm_sf, sum(avm_mf) AS avm_mf,
       sum(avm_sf) / NULLIF(sum(avm_sf) + sum(avm_mf), 0) AS sf_share
FROM value_stock WHERE state IS NOT NULL GROUP BY state, date
