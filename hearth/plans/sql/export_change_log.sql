WITH clean AS (SELECT indicator_id, region_id, date, CASE WHEN NOT isnan(value) THEN value END AS value FROM value_history WHERE date IS NOT NULL),
a AS (SELECT indicator_id, region_id, date, min(value) AS value FROM clean WHERE date <= DATE '2024-11-20' GROUP BY ALL),
b AS (SELECT indicator_id, region_id, date, max(value) AS value FROM clean WHERE date >= DATE '2000-01-01' GROUP BY ALL),
old AS (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM a QUALIFY row_number() OVER (PARTITION BY indicator_id, region_id, date_trunc('month', date) ORDER BY date DESC) = 1),
new AS (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM b QUALIFY row_number() OVER (PARTITION BY indicator_id, region_id, date_trunc('month', date) ORDER BY date DESC) = 1)
SELECT coalesce(old.indicator_id, new.indicator_id) AS indicator_id, coalesce(old.region_id, new.region_id) AS region_id, coalesce(old.month, new.month) AS month,
       CASE WHEN old.month IS NULL THEN 'added' WHEN new.month IS NULL THEN 'withdrawn' ELSE 'revised' END AS status, old.value AS old_value, new.value AS new_value
FROM old FULL JOIN new ON old.indicator_id = new.indicator_id AND old.region_id = new.region_id AND old.month = new.month
WHERE old.month IS NULL OR new.month IS NULL OR old.value IS DISTINCT FROM new.value
