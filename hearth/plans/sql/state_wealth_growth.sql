-- Month and year growth of each state's total value, counted in rows.
SELECT state, date, avm_tot,
       avm_tot / NULLIF(lag(avm_tot, 1) OVER s, 0) - 1 AS mom_change,
       avm_tot / NULLIF(lag(avm_tot, 12) OVER s, 0) - 1 AS yoy_change
FROM wealth_rollup WHERE level = 'state'
WINDOW s AS (PARTITION BY state ORDER BY date)
