-- What the six views hold once the good lines have been added to the loaded tables.
-- uses: platforms, load_dimension_rows, load_fact_rows
WITH dimensions AS (
    SELECT platform, alias, bio, email, region, city FROM profiles
    UNION ALL
    SELECT platform, alias, bio, email, region, city
    FROM load_dimension_rows WHERE status = 'loaded'
), facts AS (
    SELECT platform, alias, post, date FROM activity
    UNION ALL
    SELECT platform, alias, post, date FROM load_fact_rows WHERE status = 'loaded'
), viewed AS (
    SELECT platform, count(*) AS entries, count(post) AS posts, max(date) AS latest,
        length(platform || alias || bio || email || region || city) + 5 + sum(length(post) + 1)
            AS characters
    FROM dimensions SEMI JOIN platforms USING (platform) LEFT JOIN facts USING (platform, alias)
    GROUP BY platform, alias, bio, email, region, city
)
SELECT coalesce(lower(platform), 'all_platforms') || '_user_view' AS view_name,
    count(entries) AS n_profiles, coalesce(sum(entries), 0)::BIGINT AS n_entries,
    coalesce(sum(posts), 0)::BIGINT AS n_posts, max(latest) AS last_date,
    CASE WHEN platform IS NULL THEN coalesce(sum(characters), 0)::BIGINT END AS content_length
FROM platforms LEFT JOIN viewed USING (platform)
GROUP BY ROLLUP (platform)
