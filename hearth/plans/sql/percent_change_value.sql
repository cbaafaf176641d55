-- Month, quarter and year changes of the carried-forward nominal value, counted in rows.
WITH c AS (
    SELECT *, last_value(value IGNORE NULLS) OVER (
        PARTITION BY region_id, indicator_id
        ORDER BY date NULLS FIRST, (imputed_from <> 'observed') NULLS LAST, value NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cv
    FROM impute_hierarchical
)
SELECT indicator_id, region_id, date, value, metro, metro_state, region_type, size_rank, zip_code, state, county,
       city, RUCA1, units_sf, units_mf, imputed_from,
       cv / NULLIF(lag(cv, 12) OVER s, 0) - 1 AS yoy_change,
       cv / NULLIF(lag(cv, 3) OVER s, 0) - 1 AS qoq_change,
       cv / NULLIF(lag(cv, 1) OVER s, 0) - 1 AS mom_change
FROM c WINDOW s AS (PARTITION BY region_id, indicator_id
                    ORDER BY date NULLS FIRST, (imputed_from <> 'observed') NULLS LAST, value NULLS FIRST)
