-- Nearest price index (ties to the earlier date) and constant-dollar values.
WITH s AS (SELECT DISTINCT date AS idate, "index" AS ix FROM price_index_series),
p AS (
    SELECT d.*,
           (SELECT max(idate) FROM s WHERE s.idate <= d.date) AS prev_d,
           (SELECT min(idate) FROM s WHERE s.idate > d.date) AS next_d
    FROM division_of_state d
),
c AS (
    SELECT *, CASE WHEN prev_d IS NULL THEN next_d WHEN next_d IS NULL THEN prev_d
                   WHEN date - prev_d <= next_d - date THEN prev_d ELSE next_d END AS pick
    FROM p
)
SELECT c.* EXCLUDE (prev_d, next_d, pick), s.ix / 100 AS chained_dollar_index,
       c.value / NULLIF(s.ix / 100, 0) AS value_inf_adj
FROM c LEFT JOIN s ON s.idate = c.pick
