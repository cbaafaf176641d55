-- Staging rows (all staging columns but the surrogate row id) computed from the stock.
SELECT CAST(date AS TIMESTAMP) AS date, indicator_id, zip_code, region_id, value AS AVM_value, metro, metro_state,
       region_type, size_rank, state, county, city, RUCA1, units_sf AS count_of_sf_owner_occupied,
       units_mf AS count_of_mf_owner_occupied, yoy_change AS YoY_change_AVM_value, qoq_change AS QoQ_change_AVM_value,
       mom_change AS MoM_change_AVM_value, region, chained_dollar_index, value_inf_adj AS AVM_value_inf_adj,
       avm_sf AS agg_AVM_sf, avm_mf AS agg_AVM_mf, avm_tot AS agg_AVM_tot
FROM value_stock
