-- Pairs on different platforms that are each other's best match.
-- uses: best_matches
SELECT a.record_id AS record_a, b.record_id AS record_b,
    a.platform AS platform_a, b.platform AS platform_b, a.distance
FROM best_matches AS a
JOIN best_matches AS b ON a.match_id = b.record_id AND b.match_id = a.record_id
WHERE a.record_id < b.record_id AND a.platform != b.platform
