SELECT a.month, a.nominal_tot, a.real_sf, a.real_mf, a.real_tot, a.zips,
       a.nominal_tot / nullif(b.nominal_tot, 0) - 1 AS nominal_yoy, a.real_tot / nullif(b.real_tot, 0) - 1 AS real_yoy
FROM national_months a LEFT JOIN national_months b ON b.month = CAST(a.month - INTERVAL 1 YEAR AS DATE)
