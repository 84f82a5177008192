-- Each record graded by its nearest on every platform.
-- uses: best_matches
SELECT record_id, list(match_id ORDER BY match_platform) AS winner_ids,
    count(*) AS platform_count, avg(distance) AS avg_match_distance,
    CASE WHEN platform_count >= 3 AND avg_match_distance < 0.2 THEN 'High'
         WHEN platform_count >= 2 AND avg_match_distance < 0.3 THEN 'Medium'
         ELSE 'Low' END AS confidence_score
FROM best_matches
GROUP BY record_id
