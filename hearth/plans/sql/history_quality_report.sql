-- Data quality of the value export per indicator.
WITH dr AS (
    SELECT indicator_id, region_id, date, value, count(*) AS n FROM value_history
    GROUP BY indicator_id, region_id, date, value
), known AS (
    SELECT DISTINCT region_id FROM region_catalog
), base AS (
    SELECT dr.indicator_id, sum(n) AS n_rows, sum(n) - count(*) AS exact_repeats,
           sum(CASE WHEN value IS NULL OR isnan(value) THEN n ELSE 0 END) AS null_values,
           sum(CASE WHEN date IS NULL THEN n ELSE 0 END) AS null_dates,
           sum(CASE WHEN k.region_id IS NULL THEN n ELSE 0 END) AS unknown_region_rows
    FROM dr LEFT JOIN known k ON dr.region_id = k.region_id
    GROUP BY dr.indicator_id
), conf AS (
    SELECT indicator_id, count(*) AS conflicting_keys FROM (
        SELECT indicator_id, region_id, date FROM dr
        WHERE date IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
        GROUP BY indicator_id, region_id, date HAVING count(*) >= 2
    ) GROUP BY indicator_id
)
SELECT b.indicator_id, b.n_rows::BIGINT AS "rows", b.exact_repeats::BIGINT AS exact_repeats,
       coalesce(c.conflicting_keys, 0)::BIGINT AS conflicting_keys, b.null_values::BIGINT AS null_values,
       b.null_dates::BIGINT AS null_dates, b.unknown_region_rows::BIGINT AS unknown_region_rows,
       b.indicator_id IN (SELECT indicator_id FROM indicator_catalog) AS in_catalog
FROM base b LEFT JOIN conf c ON b.indicator_id = c.indicator_id
