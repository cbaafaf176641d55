-- Every row split over the areas of its ZIP, by the parts of its addresses; without a usable part it goes to a null area.
WITH x AS (
    SELECT CASE xwalk_type WHEN 2 THEN 'county' ELSE 'metro' END AS level, zip, geoid, tot_ratio,
           tot_ratio / sum(tot_ratio) OVER (PARTITION BY xwalk_type, zip) AS share
    FROM zip_crosswalk WHERE xwalk_type IN (2, 3) AND tot_ratio > 0 AND NOT isnan(tot_ratio)
), n AS (
    SELECT 'county' AS level, stcountyFP AS area, min(county) AS name FROM county_names GROUP BY stcountyFP
    UNION ALL SELECT 'metro', cbsa_code, min(cbsa_title) FROM cbsa_names GROUP BY cbsa_code
), p AS (
    SELECT l.level, v.date, x.geoid AS area, v.zip_code, v.avm_tot * coalesce(x.share, 1) AS part
    FROM value_stock v CROSS JOIN (VALUES ('county'), ('metro')) l(level) LEFT JOIN x ON x.level = l.level AND x.zip = v.zip_code
)
SELECT p.level, p.date, p.area, n.name, sum(part) AS avm_tot, count(DISTINCT zip_code) AS zips
FROM p LEFT JOIN n ON n.level = p.level AND n.area = p.area
GROUP BY ALL
