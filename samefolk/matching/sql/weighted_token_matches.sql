-- Each account's close nearest on every other platform, by the cosine of TF-IDF weights.
WITH counts AS (
    SELECT platform, alias, token, count(*) AS uses
    FROM (SELECT *, unnest(regexp_extract_all(lower(post), '[\pL\pN]+')) AS token FROM activity)
    WHERE alias IS NOT NULL
    GROUP BY ALL
), weights AS (
    SELECT *, uses * ln((SELECT count(DISTINCT (platform, alias)) FROM counts)
        / count(*) OVER (PARTITION BY token)) AS weight
    FROM counts
), units AS (
    SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY platform, alias)) AS unit
    FROM weights
    WHERE weight > 0
), scored AS (
    SELECT a.platform, a.alias, b.platform AS match_platform, b.alias AS match_alias,
        abs(round(1 - sum(a.unit * b.unit), 9)) AS distance
    FROM units AS a JOIN units AS b ON a.token = b.token AND a.platform != b.platform
    GROUP BY ALL
)
SELECT * FROM scored
WHERE distance < 0.3
QUALIFY row_number() OVER (
    PARTITION BY platform, alias, match_platform ORDER BY distance, match_alias) = 1
