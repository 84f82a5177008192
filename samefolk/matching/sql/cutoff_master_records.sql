-- Each record graded by its close matches on other platforms only.
-- uses: best_matches
SELECT record_id,
    coalesce(list(match_id ORDER BY match_platform) FILTER (accepted), []) AS match_ids,
    1 + count(*) FILTER (accepted) AS platform_count,
    min(distance) FILTER (accepted) AS best_match_distance,
    avg(distance) FILTER (accepted) AS avg_match_distance,
    CASE WHEN platform_count >= 3 AND avg_match_distance < 0.2 THEN 'High'
         WHEN platform_count >= 2 AND avg_match_distance < 0.3 THEN 'Medium'
         ELSE 'Low' END AS confidence_score
FROM (SELECT *, platform != match_platform AND distance < 0.3 AS accepted FROM best_matches)
GROUP BY record_id
