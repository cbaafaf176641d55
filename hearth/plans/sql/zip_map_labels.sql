-- Map-ready ZIP value per month with a geographic label.
SELECT date, zip_code, zip_code || ', United States' AS geo_label, sum_tot
FROM zip_month_wealth WHERE zip_code IS NOT NULL
