-- What the two sides of each best match have in common.
-- uses: best_matches, white_space
WITH traits AS (
    SELECT record_id,
        nullif(lower(trim(email, (FROM white_space))), '') AS email,
        nullif(lower(trim(region, (FROM white_space))), '') AS region,
        nullif(lower(trim(city, (FROM white_space))), '') AS city,
        nullif(list_distinct(regexp_extract_all(lower(bio), '[\pL\pN]+')), []) AS words
    FROM records
)
SELECT m.record_id, match_platform AS platform, match_id, distance,
    a.email = b.email AS same_email, a.region = b.region AS same_region,
    a.city = b.city AS same_city,
    (len(a.words) + len(b.words)) / len(list_distinct(a.words || b.words)) - 1 AS bio_overlap
FROM best_matches AS m
JOIN traits AS a ON a.record_id = m.record_id
JOIN traits AS b ON b.record_id = match_id
WHERE m.platform != match_platform
