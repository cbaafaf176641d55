-- One metro area per ZIP: largest address share, null shares last, ties to the smallest geoid.
SELECT zip, geoid, state, tot_ratio FROM (
    SELECT *, row_number() OVER (
        PARTITION BY zip
        ORDER BY CASE WHEN isnan(tot_ratio) THEN NULL ELSE tot_ratio END DESC NULLS LAST, geoid ASC) AS rn
    FROM zip_crosswalk WHERE xwalk_type = 3
) WHERE rn = 1
