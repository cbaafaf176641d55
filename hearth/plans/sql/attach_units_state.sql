SELECT p.*, u.units_sf, u.units_mf
FROM monthly_panel p LEFT JOIN units_by_state_vintage u ON p.state = u.state AND u.vintage = 2021
