-- The price index as a clean monthly series.
SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date,
       CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) AS "index"
FROM price_index
WHERE regexp_matches(regexp_replace(value, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
  AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
