-- Value of the own-use stock per row.
WITH d AS (
    SELECT * REPLACE (
        CASE WHEN indicator_id = 'ZCON' THEN NULL ELSE units_sf END AS units_sf,
        CASE WHEN indicator_id = 'ZSFH' THEN NULL ELSE units_mf END AS units_mf)
    FROM deflate_values
), a AS (
    SELECT *,
           coalesce(CASE WHEN indicator_id = 'ZSFH' THEN value_inf_adj * units_sf END, 0) AS avm_sf,
           coalesce(CASE WHEN indicator_id = 'ZCON' THEN value_inf_adj * units_mf END, 0) AS avm_mf
    FROM d
)
SELECT *, avm_sf + avm_mf AS avm_tot FROM a
