-- Five-digit county code with state, name and class.
SELECT stateFP || countyFP AS stcountyFP, state, county, classFP FROM county_codes
