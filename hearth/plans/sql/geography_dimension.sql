-- The ZIP geography dimension.
WITH z AS (
    SELECT region_id, zip_code, city FROM parse_regions WHERE region_type = 'zip'
), base AS (
    SELECT z.region_id, d.zip AS zip_code, d.state, z.city
    FROM z FULL OUTER JOIN zip_dominant_cbsa d ON z.zip_code = d.zip
), cty AS (
    SELECT c.zip AS zip_code, n.county FROM zip_dominant_county c JOIN county_names n ON c.geoid = n.stcountyFP
), mm AS (
    SELECT zip AS zip_code, metro, metro_state, size_rank FROM (
        SELECT *, row_number() OVER (PARTITION BY zip ORDER BY size_rank NULLS LAST, RegionID NULLS LAST) AS rn
        FROM metro_matches WHERE zip IS NOT NULL AND metro IS NOT NULL
    ) WHERE rn = 1
)
SELECT b.region_id, mm.metro, mm.metro_state, 'zip' AS region_type, mm.size_rank, b.zip_code, b.state,
       cty.county, b.city, r.RUCA1
FROM base b
LEFT JOIN cty ON b.zip_code = cty.zip_code
LEFT JOIN mm ON b.zip_code = mm.zip_code
LEFT JOIN rurality_codes r ON b.zip_code = r.zip_code
