-- The pairs that each blocking key leaves, and the true ones that it keeps.
-- uses: white_space
WITH listed AS (
    SELECT DISTINCT * FROM profiles
), cells AS (
    SELECT platform, original_figure, attribute,
        nullif(lower(trim(value, (FROM white_space))), '') AS key
    FROM listed UNPIVOT (value FOR attribute IN (alias, email, region, city))
), blocks AS (
    SELECT attribute, count(*) AS n_blocks, max(size) AS largest
    FROM (SELECT attribute, count(*) AS size FROM cells
        WHERE key IS NOT NULL GROUP BY attribute, key)
    GROUP BY attribute
), pairs AS (
    SELECT attribute, count(*) AS left_over,
        count(*) FILTER (a.original_figure = b.original_figure) AS kept
    FROM cells AS a JOIN cells AS b USING (attribute, key)
    WHERE a.platform < b.platform
    GROUP BY attribute
)
SELECT attribute, coalesce(n_blocks, 0) AS n_blocks, coalesce(largest, 0) AS largest_block,
    coalesce(left_over, 0) AS n_pairs, coalesce(kept, 0) AS n_true_pairs,
    coalesce(kept, 0) / (
        SELECT nullif(count(*), 0)
        FROM listed AS a JOIN listed AS b USING (original_figure)
        WHERE a.platform < b.platform) AS completeness
FROM unnest(['alias', 'email', 'region', 'city']) AS keys(attribute)
LEFT JOIN blocks USING (attribute)
LEFT JOIN pairs USING (attribute)
