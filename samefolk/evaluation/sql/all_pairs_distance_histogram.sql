-- The number of ordered pairs per pair of platforms and distance bucket.
-- uses: distances
SELECT platform AS query_platform, match_platform AS base_platform,
    ((distance * 1e9)::BIGINT // 50000000)::INT AS bucket, count(*) AS n_pairs
FROM distances
GROUP BY ALL
