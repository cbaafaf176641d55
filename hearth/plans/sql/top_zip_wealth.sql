-- The ten ZIPs with the largest total value in each month.
SELECT date, rank, zip_code, sum_tot FROM (
    SELECT date, zip_code, sum_tot,
           CAST(row_number() OVER (PARTITION BY date ORDER BY sum_tot DESC, zip_code ASC) AS INTEGER) AS rank
    FROM zip_month_wealth WHERE zip_code IS NOT NULL AND sum_tot IS NOT NULL
) WHERE rank <= 10
