-- Census division of each row's state, trimmed.
SELECT p.*, regexp_replace(d.region, '^\s+|\s+$', '', 'g') AS region
FROM percent_change_value p LEFT JOIN state_divisions d ON p.state = d.state
