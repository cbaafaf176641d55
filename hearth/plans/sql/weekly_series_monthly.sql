-- Month-end view of the weekly series with month and year changes counted in rows.
WITH w AS (
    SELECT * FROM month_end_values
    WHERE indicator_id IN (SELECT indicator_id FROM indicator_catalog WHERE contains(lower(indicator), 'weekly'))
), c AS (
    SELECT *, last_value(value IGNORE NULLS) OVER (
        PARTITION BY region_id, indicator_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cv
    FROM w
)
SELECT indicator_id, region_id, date, value,
       cv / NULLIF(lag(cv, 1) OVER s, 0) - 1 AS mom_change,
       cv / NULLIF(lag(cv, 12) OVER s, 0) - 1 AS yoy_change
FROM c WINDOW s AS (PARTITION BY region_id, indicator_id ORDER BY date)
