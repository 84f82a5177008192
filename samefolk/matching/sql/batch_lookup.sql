-- The answer to every lookup request.
-- uses: distances
WITH seeds AS (
    SELECT request_id, coalesce(top_k, 50) AS top_k, min(record_id) AS seed_id
    FROM lookup_requests JOIN records ON contains(lower(alias), lower(search_text))
    WHERE search_text != ''
    GROUP BY ALL
)
SELECT request_id, m.platform, seed_id, match_id, m.alias AS closest_match_alias, distance
FROM seeds
JOIN distances ON distances.record_id = seed_id AND rank = 1 AND place <= top_k
JOIN records AS m ON m.record_id = match_id
