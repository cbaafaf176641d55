-- Dense (date, indicator, ZIP) grid of the attached panel with observed counts and mean value.
WITH p AS (SELECT * FROM attach_units_nearest),
d AS (SELECT DISTINCT date FROM p WHERE date IS NOT NULL),
i AS (SELECT DISTINCT indicator_id FROM p WHERE indicator_id IS NOT NULL),
z AS (SELECT DISTINCT zip_code FROM p WHERE zip_code IS NOT NULL),
o AS (
    SELECT date, indicator_id, zip_code, count(*) AS n, avg(value) AS v
    FROM p WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY date, indicator_id, zip_code
)
SELECT d.date, i.indicator_id, z.zip_code, coalesce(o.n, 0) AS observed_rows, o.v AS value
FROM d CROSS JOIN i CROSS JOIN z
LEFT JOIN o ON o.date = d.date AND o.indicator_id = i.indicator_id AND o.zip_code = z.zip_code
