-- The fate, and the values, of every profile line.
-- uses: line_members
WITH judged AS (
    SELECT line_id,
        CASE WHEN bool_or(malformed) THEN 'malformed'
             WHEN bool_or(key NOT IN ('alias', 'bio', 'original_figure', 'email', 'region', 'city'))
                 THEN 'unknown_field'
             WHEN bool_or(type NOT IN ('VARCHAR', 'NULL')) THEN 'bad_type'
             ELSE 'loaded' END AS status
    FROM line_members
    WHERE kind = 'dimension'
    GROUP BY line_id
)
SELECT line_id, platform, status,
    max(value) FILTER (status = 'loaded' AND key = 'alias') AS alias,
    max(value) FILTER (status = 'loaded' AND key = 'bio') AS bio,
    max(value) FILTER (status = 'loaded' AND key = 'original_figure') AS original_figure,
    max(value) FILTER (status = 'loaded' AND key = 'email') AS email,
    max(value) FILTER (status = 'loaded' AND key = 'region') AS region,
    max(value) FILTER (status = 'loaded' AND key = 'city') AS city
FROM judged JOIN line_members USING (line_id)
GROUP BY line_id, platform, status
