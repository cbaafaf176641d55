-- Owner-occupied and single-family shares of occupied units.
WITH c AS (
    SELECT zip_code, vintage,
           coalesce(own_sf, 0) AS a, coalesce(own_mf, 0) AS b, coalesce(rent_sf, 0) AS c, coalesce(rent_mf, 0) AS d
    FROM survey_structure_counts
)
SELECT zip_code, vintage, (a + b) / NULLIF(a + b + c + d, 0) AS p_own, (a + c) / NULLIF(a + b + c + d, 0) AS p_sf
FROM c
