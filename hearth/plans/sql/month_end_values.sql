-- Last observation of each series in each calendar month: latest date, then largest non-null value.
SELECT indicator_id, region_id, date, value FROM (
    SELECT indicator_id, region_id, date, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
           row_number() OVER (
               PARTITION BY indicator_id, region_id, date_trunc('month', date)
               ORDER BY date DESC, CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST) AS rn
    FROM value_history WHERE date IS NOT NULL
) WHERE rn = 1
