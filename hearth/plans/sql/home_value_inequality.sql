-- Gini coefficient by its definition as half the relative mean difference between all pairs of homes.
WITH c AS (
    SELECT state, zip_code, indicator_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(avm_tot) AS v,
           sum(coalesce(CASE indicator_id WHEN 'ZSFH' THEN units_sf WHEN 'ZCON' THEN units_mf END, 0)) AS u
    FROM value_stock WHERE date IN (SELECT max(date) FROM value_stock GROUP BY date_trunc('month', date))
    GROUP BY ALL HAVING u > 0 AND v >= 0
), l AS (
    SELECT 'national' AS level, NULL AS area, month, v, u, v / u AS price FROM c
    UNION ALL SELECT 'state', state, month, v, u, v / u FROM c WHERE state IS NOT NULL
), t AS (
    SELECT level, area, month, sum(u) AS homes, sum(v) AS total FROM l GROUP BY ALL
), g AS (
    SELECT a.level, a.area, a.month, sum(a.u * b.u * abs(a.price - b.price)) AS differences
    FROM l a JOIN l b ON a.level = b.level AND a.area IS NOT DISTINCT FROM b.area AND a.month = b.month GROUP BY ALL
), o AS (
    SELECT *, coalesce(sum(u) OVER (PARTITION BY level, area, month ORDER BY price DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS dearer FROM l
), top AS (
    SELECT o.level, o.area, o.month, sum(greatest(0, least(u, 0.1 * homes - dearer)) * price) AS held
    FROM o JOIN t ON o.level = t.level AND o.area IS NOT DISTINCT FROM t.area AND o.month = t.month GROUP BY ALL
)
SELECT t.level, t.area AS state, t.month, homes, total / homes AS mean_value, differences / nullif(2 * homes * total, 0) AS gini,
       held / nullif(total, 0) AS top_tenth_share
FROM t JOIN g ON t.level = g.level AND t.area IS NOT DISTINCT FROM g.area AND t.month = g.month
JOIN top ON t.level = top.level AND t.area IS NOT DISTINCT FROM top.area AND t.month = top.month
