-- ZIPs and top metros matched on (title stem, state), full outer, with the metro id.
WITH l AS (
    SELECT d.zip, d.state, n.cbsa_title, regexp_extract(n.cbsa_title, '^[^,\-]*') AS cbsa_split
    FROM zip_dominant_cbsa d LEFT JOIN cbsa_names n ON d.geoid = n.cbsa_code
), r AS (
    SELECT RegionID, RegionName AS metro, StateName AS metro_state, SizeRank AS size_rank, msa_split,
           unnest(CASE WHEN states IS NULL OR len(states) = 0 THEN [NULL::VARCHAR] ELSE states END) AS st
    FROM top_metros
)
SELECT l.zip, l.state, l.cbsa_title, r.metro, r.metro_state, r.size_rank, r.RegionID
FROM l FULL OUTER JOIN r ON l.cbsa_split = r.msa_split AND l.state = r.st
