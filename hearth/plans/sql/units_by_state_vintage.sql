-- Own-use units by property type per state (from the ZIP's county) and vintage.
SELECT c.state, u.vintage, sum(u.units_sf) AS units_sf, sum(u.units_mf) AS units_mf, count(*) AS areas,
       count(*) FILTER (WHERE u.units_sf IS NULL AND u.units_mf IS NULL) AS areas_without_units
FROM own_use_units u JOIN zip_dominant_county c ON u.zip_code = c.zip
GROUP BY c.state, u.vintage
