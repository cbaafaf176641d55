-- Month-end values of the valued indicators within the default date range.
SELECT indicator_id, region_id, date, value FROM (
    SELECT indicator_id, region_id, date, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
           row_number() OVER (
               PARTITION BY indicator_id, region_id, date_trunc('month', date)
               ORDER BY date DESC, CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST) AS rn
    FROM value_history
    WHERE indicator_id IN ('ZSFH', 'ZCON') AND date BETWEEN DATE '1980-01-01' AND DATE '2025-01-01'
) WHERE rn = 1
