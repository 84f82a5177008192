-- For each master id and platform, the record nearest to any that bears the id.
-- uses: distances
SELECT master_id, match_platform, match_id, distance
FROM distances
QUALIFY row_number() OVER (PARTITION BY master_id, match_platform ORDER BY distance, match_id) = 1
