-- Margins of the survey vintage that each row's units come from, as the root of summed squares.
WITH areas AS (
    SELECT zip_code, date AS udate FROM own_use_units WHERE vintage IN (2013, 2017, 2021)
), newest AS (
    SELECT zip_code, max(date) AS newest FROM attach_units_nearest WHERE zip_code IS NOT NULL GROUP BY zip_code
), r AS (
    SELECT v.*, CASE WHEN imputed_from = 'observed' THEN v.date ELSE newest END AS t
    FROM value_stock v LEFT JOIN newest USING (zip_code) WHERE state IS NOT NULL
), d AS (
    SELECT r.*, (SELECT arg_min(udate, (abs(udate - r.t), udate)) FROM areas WHERE areas.zip_code = r.zip_code) AS udate FROM r
), m AS (
    SELECT NAME, vintage, kind, sum(x * x) AS squares
    FROM (
        SELECT NAME, vintage, CASE WHEN cell IN ('B25032_003M', 'B25032_004M') THEN 'ZSFH' ELSE 'ZCON' END AS kind,
               CASE WHEN regexp_full_match(trim(text), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(text) AS DOUBLE) END AS x
        FROM (UNPIVOT (SELECT NAME, vintage, B25032_003M, B25032_004M, B25032_005M, B25032_006M, B25032_007M, B25032_008M, B25032_009M, B25032_010M
                       FROM acs_tenure)
              ON B25032_003M, B25032_004M, B25032_005M, B25032_006M, B25032_007M, B25032_008M, B25032_009M, B25032_010M
              INTO NAME cell VALUE text)
    ) WHERE x >= 0 GROUP BY ALL
), z AS (
    SELECT nullif(regexp_extract(NAME, '([0-9]{5})\s*$', 1), '') AS zip_code, make_date(vintage, 12, 31) AS udate, kind, squares FROM m
)
SELECT d.state, d.date, sum(avm_tot) AS avm_tot,
       sqrt(sum(coalesce(CASE WHEN (CASE d.indicator_id WHEN 'ZSFH' THEN units_sf ELSE units_mf END) IS NOT NULL
                              THEN value_inf_adj * value_inf_adj * squares END, 0))) AS margin,
       count(*) FILTER (squares IS NULL) AS unmeasured
FROM d LEFT JOIN z ON z.zip_code = d.zip_code AND z.udate = d.udate AND z.kind = d.indicator_id
GROUP BY d.state, d.date
