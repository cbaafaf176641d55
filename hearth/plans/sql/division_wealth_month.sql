-- Value per census division and month with its share of the month's total.
WITH d AS (SELECT region, date, sum(avm_tot) AS avm_tot FROM value_stock GROUP BY region, date),
t AS (SELECT date, sum(avm_tot) AS total FROM value_stock GROUP BY date)
SELECT d.region, d.date, d.avm_tot, d.avm_tot / NULLIF(t.total, 0) AS share
FROM d JOIN t ON d.date = t.date WHERE d.region IS NOT NULL
