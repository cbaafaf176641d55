-- Value per top metro and month with year-over-year change counted in rows.
WITH m AS (
    SELECT metro, date, min(size_rank) AS size_rank, sum(avm_tot) AS avm_tot
    FROM value_stock WHERE metro IS NOT NULL GROUP BY metro, date
)
SELECT metro, date, size_rank, avm_tot,
       avm_tot / NULLIF(lag(avm_tot, 12) OVER (PARTITION BY metro ORDER BY date), 0) - 1 AS yoy_change
FROM m
