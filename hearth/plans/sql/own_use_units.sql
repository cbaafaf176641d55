-- Own-use units by property type per area and vintage.
WITH s AS (
    SELECT zip_code, vintage, date, v4, v5, v6, v7, v8,
           t3 + t4 AS own_sf, t5 + t6 + t7 + t8 + t9 + t10 AS own_mf,
           t14 + t15 AS rent_sf, t16 + t17 + t18 + t19 + t20 + t21 AS rent_mf
    FROM survey_table
), p AS (
    SELECT *,
           (coalesce(own_sf, 0) + coalesce(own_mf, 0))
               / NULLIF(coalesce(own_sf, 0) + coalesce(own_mf, 0) + coalesce(rent_sf, 0) + coalesce(rent_mf, 0), 0) AS p_own,
           (coalesce(own_sf, 0) + coalesce(rent_sf, 0))
               / NULLIF(coalesce(own_sf, 0) + coalesce(own_mf, 0) + coalesce(rent_sf, 0) + coalesce(rent_mf, 0), 0) AS p_sf
    FROM s
), v AS (
    SELECT *, v4 + v5 + (v6 + v7 + v8) * p_own AS vacant_own FROM p
)
SELECT zip_code, vintage, date, own_sf + vacant_own * p_sf AS units_sf, own_mf + vacant_own * (1 - p_sf) AS units_mf
FROM v
