-- Every pair of records under the match distance.
-- uses: distances
SELECT record_id AS record_a, match_id AS record_b, distance,
    platform = match_platform AS same_platform, if(distance < 0.2, 'High', 'Medium') AS band
FROM distances
WHERE record_id < match_id AND distance < 0.3
