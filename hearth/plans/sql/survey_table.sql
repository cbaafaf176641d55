-- One numeric row per survey area and vintage present in either survey table.
WITH v AS (
    SELECT NAME, vintage,
           CASE WHEN regexp_matches(regexp_replace(B25004_001E, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(B25004_001E, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v1,
           CASE WHEN regexp_matches(regexp_replace(B25004_002E, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(B25004_002E, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v2,
           CASE WHEN regexp_matches(regexp_replace(B25004_003E, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(B25004_003E, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v3,
           CASE WHEN regexp_matches(regexp_replace(B25004_004E, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(B25004_004E, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v4,
           CASE WHEN regexp_matches(regexp_replace(B25004_005E, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(B25004_005E, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v5,
           CASE WHEN regexp_matches(regexp_replace(B25004_006E, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(B25004_006E, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v6,
           CASE WHEN regexp_matches(regexp_replace(B25004_007E, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(B25004_007E, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v7,
           CASE WHEN regexp_matches(regexp_replace(B25004_008E, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(B25004_008E, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v8
    FROM acs_vacancy
), t AS (
    SELECT NAME, vintage,
           CASE WHEN regexp_matches(regexp_replace(B25032_001E, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(B25032_001E, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS t1,
           CASE WHEN regexp_matches(regexp_replace(B25032_002E, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(B25032_002E, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS t2,
           CASE WHEN regexp_matches(regexp_replace(B25032_003E, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(B25032_003E, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS t3,
           CASE WHEN regexp_matches(regexp_replace(B25032_004E, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(B25032_004E, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS t4,
           CASE WHEN regexp_matches(regexp_replace(B25032_005E, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(B25032_005E, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS t5,
           CASE WHEN regexp_matches(regexp_replace(B25032_006E, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(B25032_006E, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS t6,
           CASE WHEN regexp_matches(regexp_replace(B25032_007E, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(B25032_007E, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS t7,
           CASE WHEN regexp_matches(regexp_replace(B25032_008E, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(B25032_008E, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS t8,
           CASE WHEN regexp_matches(regexp_replace(B25032_009E, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(B25032_009E, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS t9,
           CASE WHEN regexp_matches(regexp_replace(B25032_010E, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(B25032_010E, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS t10,
           CASE WHEN regexp_matches(regexp_replace(B25032_011E, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(B25032_011E, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS t11,
           CASE WHEN regexp_matches(regexp_replace(B25032_012E, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(B25032_012E, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS t12,
           CASE WHEN regexp_matches(regexp_replace(B25032_013E, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(B25032_013E, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS t13,
           CASE WHEN regexp_matches(regexp_replace(B25032_014E, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(B25032_014E, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS t14,
           CASE WHEN regexp_matches(regexp_replace(B25032_015E, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(B25032_015E, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS t15,
           CASE WHEN regexp_matches(regexp_replace(B25032_016E, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(B25032_016E, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS t16,
           CASE WHEN regexp_matches(regexp_replace(B25032_017E, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(B25032_017E, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS t17,
           CASE WHEN regexp_matches(regexp_replace(B25032_018E, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(B25032_018E, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS t18,
           CASE WHEN regexp_matches(regexp_replace(B25032_019E, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(B25032_019E, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS t19,
           CASE WHEN regexp_matches(regexp_replace(B25032_020E, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(B25032_020E, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS t20,
           CASE WHEN regexp_matches(regexp_replace(B25032_021E, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(B25032_021E, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS t21,
           CASE WHEN regexp_matches(regexp_replace(B25032_022E, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(B25032_022E, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS t22,
           CASE WHEN regexp_matches(regexp_replace(B25032_023E, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(B25032_023E, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS t23
    FROM acs_tenure
), j AS (
    SELECT * FROM v FULL OUTER JOIN t USING (NAME, vintage)
)
SELECT string_split(NAME, ' ')[2] AS zip_code, vintage, make_date(vintage, 12, 31) AS date,
       v1, v2, v3, v4, v5, v6, v7, v8, t1, t2, t3, t4, t5, t6, t7, t8, t9, t10, t11, t12, t13, t14, t15, t16, t17, t18, t19, t20, t21, t22, t23
FROM j
