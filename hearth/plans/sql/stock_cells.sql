SELECT state, indicator_id, coalesce(zip_code, '') AS zip, CAST(date_trunc('month', date) AS DATE) AS month, sum(avm_tot) AS v,
       sum(coalesce(CASE indicator_id WHEN 'ZSFH' THEN units_sf WHEN 'ZCON' THEN units_mf END, 0)) AS u
FROM value_stock
WHERE state IS NOT NULL AND date IN (SELECT max(date) FROM value_stock WHERE state IS NOT NULL GROUP BY date_trunc('month', date))
GROUP BY ALL HAVING u <> 0
