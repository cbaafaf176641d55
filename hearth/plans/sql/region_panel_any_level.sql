-- Monthly panel of all indicators at all region levels with parsed attributes.
WITH m AS (
    SELECT indicator_id, region_id, date, value FROM (
        SELECT indicator_id, region_id, date, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
               row_number() OVER (
                   PARTITION BY indicator_id, region_id, date_trunc('month', date)
                   ORDER BY date DESC, CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST) AS rn
        FROM value_history WHERE date BETWEEN DATE '1980-01-01' AND DATE '2025-01-01'
    ) WHERE rn = 1
)
SELECT m.indicator_id, m.region_id, m.date, m.value, p.region_type, p.zip_code, p.state, p.county, p.city, p.metro
FROM m JOIN parse_regions p ON m.region_id = p.region_id
