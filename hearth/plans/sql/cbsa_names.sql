-- Distinct metro-area code and title pairs among central counties.
SELECT DISTINCT cbsa_code, cbsa_title FROM cbsa_counties WHERE central_outlying_county = 'Central'
