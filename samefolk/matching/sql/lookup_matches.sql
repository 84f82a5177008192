-- The seed's closest profile on each platform, among its fifty nearest.
-- uses: seed, distances
SELECT seed.alias AS query_user_alias, m.platform, m.alias AS closest_match_alias,
    m.bio, m.email, m.region, m.city, distance
FROM seed JOIN distances USING (record_id) JOIN records AS m ON m.record_id = match_id
WHERE place <= 50 AND rank = 1
