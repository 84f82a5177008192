-- Authors without a profile, and the alias that was probably meant.
-- uses: white_space
WITH orphans AS (
    SELECT platform, alias, count(*) AS n_posts, min(date) AS first_date, max(date) AS last_date
    FROM activity ANTI JOIN profiles USING (platform, alias)
    GROUP BY platform, alias
)
SELECT o.*, min(p.alias) AS suggested_alias
FROM orphans AS o
CROSS JOIN white_space AS space(characters)
LEFT JOIN profiles AS p ON p.platform = o.platform
    AND lower(trim(p.alias, characters)) = lower(trim(o.alias, characters))
GROUP BY ALL
