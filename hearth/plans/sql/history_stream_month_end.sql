-- The streamed month-end panel equals the month-end values of the whole export.
SELECT indicator_id, region_id, date, value FROM month_end_values
