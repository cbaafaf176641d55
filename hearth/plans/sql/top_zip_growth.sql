-- The ten ZIPs with the fastest year-over-year growth of total value in each month.
SELECT CAST(date AS TIMESTAMP) AS date, rank, zip_code, YoY_change_AVM_tot FROM (
    SELECT date, zip_code, YoY_change_AVM_tot,
           CAST(row_number() OVER (PARTITION BY date ORDER BY YoY_change_AVM_tot DESC, zip_code ASC) AS INTEGER) AS rank
    FROM aggregate_growth WHERE zip_code IS NOT NULL AND YoY_change_AVM_tot IS NOT NULL
) WHERE rank <= 10
