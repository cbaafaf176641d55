-- Monthly panel of ZIP regions with their geography.
SELECT m.indicator_id, m.region_id, m.date, m.value, g.metro, g.metro_state, g.region_type, g.size_rank,
       g.zip_code, g.state, g.county, g.city, g.RUCA1
FROM panel_month_end m JOIN geography_dimension g ON m.region_id = g.region_id
