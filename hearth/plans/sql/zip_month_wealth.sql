-- Total value per ZIP and month.
SELECT date, zip_code, sum(agg_AVM_sf) AS sum_sf, sum(agg_AVM_mf) AS sum_mf, sum(agg_AVM_tot) AS sum_tot
FROM staging_rows GROUP BY date, zip_code
