-- The fifty nearest records of every record.
-- uses: distances
SELECT record_id AS query_id, place AS neighbour_rank, match_id AS neighbour_id,
    match_platform AS platform, distance
FROM distances
WHERE place <= 50
