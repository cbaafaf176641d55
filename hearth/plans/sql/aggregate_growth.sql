-- Month, quarter and year growth of ZIP value sums by property type and in total.
SELECT CAST(date AS DATE) AS date, zip_code,
       sum_sf / NULLIF(lag(sum_sf, 1) OVER s, 0) - 1 AS MoM_change_AVM_sf,
       sum_sf / NULLIF(lag(sum_sf, 3) OVER s, 0) - 1 AS QoQ_change_AVM_sf,
       sum_sf / NULLIF(lag(sum_sf, 12) OVER s, 0) - 1 AS YoY_change_AVM_sf,
       sum_mf / NULLIF(lag(sum_mf, 1) OVER s, 0) - 1 AS MoM_change_AVM_mf,
       sum_mf / NULLIF(lag(sum_mf, 3) OVER s, 0) - 1 AS QoQ_change_AVM_mf,
       sum_mf / NULLIF(lag(sum_mf, 12) OVER s, 0) - 1 AS YoY_change_AVM_mf,
       sum_tot / NULLIF(lag(sum_tot, 1) OVER s, 0) - 1 AS MoM_change_AVM_tot,
       sum_tot / NULLIF(lag(sum_tot, 3) OVER s, 0) - 1 AS QoQ_change_AVM_tot,
       sum_tot / NULLIF(lag(sum_tot, 12) OVER s, 0) - 1 AS YoY_change_AVM_tot
FROM zip_month_wealth WINDOW s AS (PARTITION BY zip_code ORDER BY date)
