-- Per state: ZIP regions lacking ZIP, county, metro or rurality code; crosswalk ZIPs lacking a region.
SELECT state,
       count(*) FILTER (WHERE region_id IS NOT NULL) AS zip_regions,
       count(*) FILTER (WHERE region_id IS NOT NULL AND zip_code IS NULL) AS no_zip,
       count(*) FILTER (WHERE region_id IS NOT NULL AND county IS NULL) AS no_county,
       count(*) FILTER (WHERE region_id IS NOT NULL AND metro IS NULL) AS no_metro,
       count(*) FILTER (WHERE region_id IS NOT NULL AND RUCA1 IS NULL) AS no_ruca,
       count(*) FILTER (WHERE region_id IS NULL) AS crosswalk_only
FROM geography_dimension GROUP BY state
