-- Survey quality per vintage: areas, unreadable cells, all-zero areas, one-sided areas.
WITH cells AS (
    SELECT NAME, vintage, 'v' AS side, unnest([B25004_001E, B25004_002E, B25004_003E, B25004_004E, B25004_005E,
                                                B25004_006E, B25004_007E, B25004_008E]) AS x
    FROM acs_vacancy
    UNION ALL
    SELECT NAME, vintage, 't', unnest([B25032_001E, B25032_002E, B25032_003E, B25032_004E, B25032_005E, B25032_006E,
                                       B25032_007E, B25032_008E, B25032_009E, B25032_010E, B25032_011E, B25032_012E,
                                       B25032_013E, B25032_014E, B25032_015E, B25032_016E, B25032_017E, B25032_018E,
                                       B25032_019E, B25032_020E, B25032_021E, B25032_022E, B25032_023E])
    FROM acs_tenure
), parsed AS (
    SELECT NAME, vintage, side,
           coalesce(regexp_matches(regexp_replace(x, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'), false) AS ok,
           x
    FROM cells
), area AS (
    SELECT NAME, vintage,
           count(*) FILTER (WHERE side = 'v') > 0 AS in_v,
           count(*) FILTER (WHERE side = 't') > 0 AS in_t,
           count(*) FILTER (WHERE NOT ok) AS unreadable,
           count(*) FILTER (WHERE ok) AS readable,
           count(*) FILTER (WHERE ok AND TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS DOUBLE) <> 0) AS nonzero
    FROM parsed GROUP BY NAME, vintage
)
SELECT vintage, count(*) AS areas, sum(unreadable)::BIGINT AS unreadable_cells,
       count(*) FILTER (WHERE in_v AND in_t AND readable > 0 AND nonzero = 0) AS all_zero_areas,
       count(*) FILTER (WHERE in_v AND NOT in_t) AS vacancy_only,
       count(*) FILTER (WHERE in_t AND NOT in_v) AS tenure_only
FROM area GROUP BY vintage
