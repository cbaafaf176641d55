-- Metros with stored size rank up to 100, with name stem and parsed state list.
SELECT RegionID, SizeRank, RegionName, RegionType, StateName, MSAStateName,
       split_part(RegionName, ',', 1) AS msa_split,
       from_json(replace(MSAStateName, '''', '"'), '["VARCHAR"]') AS states
FROM metro_map WHERE SizeRank <= 100
