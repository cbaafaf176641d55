-- Crosswalk quality per crosswalk type.
WITH r AS (
    SELECT xwalk_type, zip, geoid, CASE WHEN isnan(tot_ratio) THEN NULL ELSE tot_ratio END AS ratio FROM zip_crosswalk
), known AS (
    SELECT DISTINCT 2 AS xwalk_type, stcountyFP AS geoid FROM county_names
    UNION SELECT DISTINCT 3, cbsa_code FROM cbsa_counties WHERE cbsa_code IS NOT NULL
    UNION SELECT 3, '99999'
), pz AS (
    SELECT xwalk_type, zip, max(ratio) AS mx, sum(ratio) AS s FROM r GROUP BY xwalk_type, zip
), tied AS (
    SELECT r.xwalk_type, r.zip, count(*) AS n
    FROM r JOIN pz ON r.xwalk_type = pz.xwalk_type AND r.zip = pz.zip AND r.ratio = pz.mx
    GROUP BY r.xwalk_type, r.zip
), a AS (
    SELECT r.xwalk_type, count(DISTINCT r.zip) AS zips, count(*) AS n_rows,
           count(*) FILTER (WHERE r.ratio IS NULL) AS null_ratio_rows,
           count(*) FILTER (WHERE k.geoid IS NULL) AS unknown_geoid_rows
    FROM r LEFT JOIN known k ON r.xwalk_type = k.xwalk_type AND r.geoid = k.geoid
    GROUP BY r.xwalk_type
), b AS (
    SELECT pz.xwalk_type,
           count(*) FILTER (WHERE t.n >= 2) AS tied_zips,
           count(*) FILTER (WHERE pz.mx IS NOT NULL AND (pz.s < 0.99 OR pz.s > 1.01)) AS off_sum_zips
    FROM pz LEFT JOIN tied t ON pz.xwalk_type = t.xwalk_type AND pz.zip = t.zip
    GROUP BY pz.xwalk_type
)
SELECT a.xwalk_type, a.zips, a.n_rows AS "rows", a.null_ratio_rows, b.tied_zips, b.off_sum_zips, a.unknown_geoid_rows
FROM a JOIN b ON a.xwalk_type = b.xwalk_type
