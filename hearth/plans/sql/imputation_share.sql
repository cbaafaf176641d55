-- How much of each state's monthly value rests on imputed cells.
WITH s AS (
    SELECT state, date,
           count(*) FILTER (WHERE imputed_from = 'observed') AS observed,
           count(*) FILTER (WHERE imputed_from = 'county') AS county_filled,
           count(*) FILTER (WHERE imputed_from = 'state') AS state_filled,
           sum(CASE WHEN imputed_from IN ('county', 'state') THEN avm_tot ELSE 0 END) AS filled_value,
           sum(avm_tot) AS total_value
    FROM value_stock WHERE state IS NOT NULL GROUP BY state, date
)
SELECT state, date, observed, county_filled, state_filled,
       (county_filled + state_filled) / NULLIF(observed + county_filled + state_filled, 0) AS filled_share,
       filled_value / NULLIF(total_value, 0) AS wealth_filled_share
FROM s
