-- Each record graded by its five nearest, beside its grade from all platforms.
-- uses: distances, record_grades
WITH near AS (
    SELECT record_id, count(*) AS platform_count, avg(distance) AS avg_match_distance,
        CASE WHEN platform_count >= 3 AND avg_match_distance < 0.2 THEN 'High'
             WHEN platform_count >= 2 AND avg_match_distance < 0.3 THEN 'Medium'
             ELSE 'Low' END AS confidence_score
    FROM distances
    WHERE place <= 5 AND rank = 1
    GROUP BY record_id
)
SELECT near.*, record_grades.confidence_score AS all_platform_score
FROM near JOIN record_grades USING (record_id)
