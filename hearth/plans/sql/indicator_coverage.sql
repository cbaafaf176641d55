-- Coverage of every indicator by region type, with the catalogue description.
WITH h AS (
    SELECT v.indicator_id, v.region_id, v.date, r.region_type
    FROM value_history v LEFT JOIN region_catalog r ON v.region_id = r.region_id
), o AS (
    SELECT indicator_id, region_type, count(DISTINCT region_id) AS regions, count(*) AS n_rows,
           min(date) AS first_date, max(date) AS last_date
    FROM h GROUP BY indicator_id, region_type
), u AS (
    SELECT indicator_id, NULL::VARCHAR AS region_type, 0::BIGINT AS regions, 0::BIGINT AS n_rows,
           NULL::DATE AS first_date, NULL::DATE AS last_date
    FROM indicator_catalog WHERE indicator_id NOT IN (SELECT DISTINCT indicator_id FROM value_history)
), a AS (SELECT * FROM o UNION ALL SELECT * FROM u)
SELECT a.indicator_id, a.region_type, regexp_replace(c.indicator, '^\s+|\s+$', '', 'g') AS indicator,
       a.regions, a.n_rows AS "rows", a.first_date, a.last_date
FROM a LEFT JOIN indicator_catalog c ON a.indicator_id = c.indicator_id
