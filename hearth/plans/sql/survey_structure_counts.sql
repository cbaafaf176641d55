-- Owner and renter units in single- and multi-family structures per area and vintage.
SELECT zip_code, vintage,
       t3 + t4 AS own_sf,
       t5 + t6 + t7 + t8 + t9 + t10 AS own_mf,
       t14 + t15 AS rent_sf,
       t16 + t17 + t18 + t19 + t20 + t21 AS rent_mf
FROM survey_table
