SELECT CAST(date_trunc('month', date) AS DATE) AS month,
       sum(coalesce(value * CASE indicator_id WHEN 'ZSFH' THEN units_sf WHEN 'ZCON' THEN units_mf END, 0)) AS nominal_tot,
       sum(avm_sf) AS real_sf, sum(avm_mf) AS real_mf, sum(avm_tot) AS real_tot, count(DISTINCT zip_code) AS zips
FROM value_stock
WHERE date IN (SELECT max(date) FROM value_stock GROUP BY date_trunc('month', date))
GROUP BY 1
