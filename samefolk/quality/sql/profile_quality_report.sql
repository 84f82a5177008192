-- How complete and how distinctive each attribute is on each platform.
-- uses: white_space
WITH cells AS (
    SELECT platform, attribute, value, trim(value, (FROM white_space)) != '' AS filled,
        count(*) OVER (PARTITION BY platform, attribute, value) AS uses
    FROM profiles UNPIVOT INCLUDE NULLS (value FOR attribute IN (alias, bio, email, region, city))
)
SELECT platform, attribute, count(*) AS n_rows, count(*) FILTER (value IS NULL) AS n_null,
    count(*) FILTER (NOT filled) AS n_blank, count(DISTINCT value) FILTER (filled) AS n_distinct,
    first(value ORDER BY uses DESC, value) FILTER (filled) AS top_value,
    coalesce(max(uses) FILTER (filled), 0) AS top_count
FROM cells
GROUP BY platform, attribute
