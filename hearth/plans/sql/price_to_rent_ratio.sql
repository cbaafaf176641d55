-- Price-to-rent ratio per region and month from the all-homes value and rent series.
WITH p AS (
    SELECT region_id, date_trunc('month', date)::DATE AS month,
           max(value) FILTER (WHERE indicator_id = 'ZALH') AS home_value,
           max(value) FILTER (WHERE indicator_id = 'RNTA') AS rent
    FROM month_end_values
    WHERE indicator_id IN ('ZALH', 'RNTA') AND value IS NOT NULL
    GROUP BY region_id, date_trunc('month', date)
)
SELECT region_id, month, home_value, rent, home_value / NULLIF(12 * rent, 0) AS price_to_rent
FROM p WHERE home_value IS NOT NULL AND rent IS NOT NULL
