-- The fate, and the values, of every post line.
-- uses: line_members
WITH checked AS (
    SELECT *,
        CASE WHEN key IN ('platform', 'alias', 'post') THEN type = 'VARCHAR'
             WHEN key IN ('likes', 'shares', 'comments')
                 THEN type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(value AS BIGINT) IS NOT NULL
             WHEN key = 'date' THEN type = 'VARCHAR'
                 AND regexp_full_match(
                     value, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
                 AND coalesce(year(TRY_CAST(value AS TIMESTAMP)) > 0, false) END AS fits
    FROM line_members
    WHERE kind = 'fact'
), judged AS (
    SELECT line_id,
        CASE WHEN bool_or(malformed) THEN 'malformed'
             WHEN bool_or(key IS NOT NULL AND fits IS NULL) THEN 'unknown_field'
             WHEN bool_or(type != 'NULL' AND NOT fits) THEN 'bad_type'
             ELSE 'loaded' END AS status
    FROM checked
    GROUP BY line_id
)
SELECT line_id, platform, status,
    max(value) FILTER (status = 'loaded' AND key = 'alias') AS alias,
    max(value) FILTER (status = 'loaded' AND key = 'post') AS post,
    max(value) FILTER (status = 'loaded' AND key = 'likes')::BIGINT AS likes,
    max(value) FILTER (status = 'loaded' AND key = 'shares')::BIGINT AS shares,
    max(value) FILTER (status = 'loaded' AND key = 'comments')::BIGINT AS comments,
    max(value) FILTER (status = 'loaded' AND key = 'date')::TIMESTAMP AS date
FROM judged JOIN line_members USING (line_id)
GROUP BY line_id, platform, status
