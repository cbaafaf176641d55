-- A downturn starts at a row no earlier row exceeds and the next one falls below; it ends at the first later row as high.
WITH s AS (
    SELECT indicator_id, region_id, date, value, lead(value) OVER w AS following,
           max(value) OVER (PARTITION BY indicator_id, region_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM month_end_values
    WHERE value > 0 AND NOT isnan(value) AND indicator_id IN (SELECT indicator_id FROM indicator_catalog WHERE category = 'Home values')
    WINDOW w AS (PARTITION BY indicator_id, region_id ORDER BY date)
), p AS (
    SELECT a.indicator_id, a.region_id, a.date, a.value, min(b.date) AS recovery_date
    FROM s a LEFT JOIN s b ON b.indicator_id = a.indicator_id AND b.region_id = a.region_id AND b.date > a.date AND b.value >= a.value
    WHERE a.following < a.value AND a.value >= coalesce(a.before, 0)
    GROUP BY ALL
)
SELECT p.indicator_id, p.region_id, p.date AS peak_date, p.value AS peak_value, arg_min(s.date, (s.value, s.date)) AS trough_date,
       min(s.value) AS trough_value, 1 - min(s.value) / p.value AS depth, p.recovery_date
FROM p JOIN s ON s.indicator_id = p.indicator_id AND s.region_id = p.region_id AND s.date > p.date
             AND s.date < coalesce(p.recovery_date, DATE '9999-12-31')
GROUP BY p.indicator_id, p.region_id, p.date, p.value, p.recovery_date
