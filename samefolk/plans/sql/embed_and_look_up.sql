-- The sample person's closest profile on each platform, by word-hashing vectors.
-- uses: hashed_records
WITH seed AS (
    FROM hashed_records WHERE contains(lower(alias), 'aturing') ORDER BY record_id LIMIT 1
), nearest AS (
    SELECT seed.alias AS query_user_alias, m.*,
        abs(round(1 - list_cosine_similarity(seed.embedding, m.embedding), 9)) AS distance
    FROM seed, hashed_records AS m
    ORDER BY distance, m.record_id
    LIMIT 50
)
SELECT query_user_alias, platform, alias AS closest_match_alias, bio, email, region, city, distance
FROM nearest
QUALIFY row_number() OVER (PARTITION BY platform ORDER BY distance, record_id) = 1
