-- Value per rurality code and month with its share of the month's total.
WITH r AS (SELECT date, RUCA1, sum(avm_tot) AS avm_tot FROM value_stock GROUP BY date, RUCA1)
SELECT date, RUCA1, avm_tot, avm_tot / NULLIF(sum(avm_tot) OVER (PARTITION BY date), 0) AS share FROM r
