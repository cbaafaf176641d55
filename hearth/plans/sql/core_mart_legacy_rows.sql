-- Mart rows without the surrogate row id: staging rows, trimmed division, ZIP-month growth.
SELECT s.*, regexp_replace(d.region, '^\s+|\s+$', '', 'g') AS region_dbt_derived, g.MoM_change_AVM_sf, g.QoQ_change_AVM_sf, g.YoY_change_AVM_sf, g.MoM_change_AVM_mf, g.QoQ_change_AVM_mf, g.YoY_change_AVM_mf, g.MoM_change_AVM_tot, g.QoQ_change_AVM_tot, g.YoY_change_AVM_tot
FROM staging_rows s
LEFT JOIN state_divisions d ON s.state = d.state
LEFT JOIN aggregate_growth_legacy g ON CAST(s.date AS DATE) = g.date AND s.zip_code = g.zip_code
