-- Every profile's mean word vector.
-- uses: unified_profiles
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS profile FROM unified_profiles
), uses AS (
    SELECT profile, unnest(regexp_extract_all(lower(content), '[\pL\pN]+')) AS token FROM numbered
), cells AS (
    SELECT profile, cell, avg(weights[cell]) AS mean, count(*) AS known
    FROM uses JOIN model_tokens USING (token), range(1, 33) AS cells(cell)
    WHERE len(weights) = 32 AND len([w FOR w IN weights IF isfinite(w)]) = 32
    GROUP BY profile, cell
), vectors AS (
    SELECT profile, known, list(mean ORDER BY cell) AS embedding FROM cells GROUP BY profile, known
)
SELECT platform, alias, bio, email, region, city, coalesce(known, 0) AS known_tokens, embedding
FROM numbered LEFT JOIN vectors USING (profile)
