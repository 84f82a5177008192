-- Close matches whose runner-up is less than 0.02 farther.
-- uses: distances
SELECT record_id, match_platform AS platform, a.match_id AS best_id, b.match_id AS second_id,
    a.distance AS best_distance, b.distance AS second_distance
FROM distances AS a JOIN distances AS b USING (record_id, match_platform)
WHERE a.rank = 1 AND b.rank = 2 AND a.platform != match_platform
    AND a.distance < 0.3 AND round(b.distance - a.distance, 9) < 0.02
