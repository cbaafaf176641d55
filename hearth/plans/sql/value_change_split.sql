WITH pairs AS (
  SELECT coalesce(a.state, b.state) AS state, coalesce(a.month, CAST(b.month + INTERVAL 1 YEAR AS DATE)) AS month, a.v, a.u, b.v AS v0, b.u AS u0
  FROM stock_cells a FULL JOIN stock_cells b
    ON a.state = b.state AND a.indicator_id = b.indicator_id AND a.zip = b.zip AND a.month = CAST(b.month + INTERVAL 1 YEAR AS DATE))
SELECT state, month, sum(v0) AS start_value, sum(v) AS end_value,
       sum(coalesce(u0 * (v / u - v0 / u0), 0)) AS price_effect, sum(coalesce(v / u * (u - u0), 0)) AS units_effect,
       sum(CASE WHEN v0 IS NULL THEN v WHEN v IS NULL THEN -v0 ELSE 0 END) AS entry_exit
FROM pairs GROUP BY state, month HAVING count(v) > 0 AND count(v0) > 0
