-- Distinct valid value rows: dated, valued, catalogued indicator and region.
SELECT DISTINCT v.indicator_id, v.region_id, v.date, v.value
FROM value_history v
WHERE v.date IS NOT NULL AND v.value IS NOT NULL AND NOT isnan(v.value)
  AND v.indicator_id IN (SELECT indicator_id FROM indicator_catalog)
  AND v.region_id IN (SELECT region_id FROM region_catalog)
