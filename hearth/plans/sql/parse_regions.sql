-- Region descriptions parsed into ZIP, state, county, city and metro by region type.
WITH t AS (
    SELECT region_id, region_type, region,
           list_transform(string_split(region, ';'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS tk
    FROM region_catalog
)
SELECT region_id, region_type, region,
       CASE WHEN region_type = 'zip' THEN NULLIF(regexp_extract(region, '[0-9]{5}'), '') END AS zip_code,
       CASE WHEN region_type = 'zip' THEN list_filter(tk, lambda x: x IN (
                'AL', 'AK', 'AZ', 'AR', 'CA', 'CO', 'CT', 'DE', 'FL', 'GA', 'HI', 'ID', 'IL', 'IN', 'IA',
                'KS', 'KY', 'LA', 'ME', 'MD', 'MA', 'MI', 'MN', 'MS', 'MO', 'MT', 'NE', 'NV', 'NH', 'NJ',
                'NM', 'NY', 'NC', 'ND', 'OH', 'OK', 'OR', 'PA', 'RI', 'SC', 'SD', 'TN', 'TX', 'UT', 'VT',
                'VA', 'WA', 'WV', 'WI', 'WY', 'DC', 'PR', 'GU', 'VI', 'AS', 'MP', 'FM', 'MH', 'PW'))[1]
            WHEN region_type = 'state' THEN region
            WHEN region_type = 'metro' AND len(tk) = 2 THEN tk[2] END AS state,
       CASE WHEN region_type = 'zip' THEN list_filter(tk, lambda x: contains(lower(x), 'county'))[1] END AS county,
       CASE WHEN region_type = 'zip' AND len(tk) IN (4, 5) THEN tk[len(tk)] END AS city,
       CASE WHEN region_type = 'zip' AND len(tk) > 3 AND NOT contains(lower(tk[3]), 'county') THEN tk[3]
            WHEN region_type = 'metro' THEN tk[1] END AS metro
FROM t
