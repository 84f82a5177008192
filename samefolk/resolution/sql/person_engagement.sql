-- Each person's posts and engagement in total.
-- uses: person_posts
SELECT person_id, count(platform) AS n_posts,
    coalesce(sum(likes), 0)::BIGINT AS likes, coalesce(sum(shares), 0)::BIGINT AS shares,
    coalesce(sum(comments), 0)::BIGINT AS comments, min(date) AS first_date, max(date) AS last_date,
    first(platform ORDER BY on_platform DESC, platform) AS main_platform
FROM (SELECT DISTINCT person_id FROM members)
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY person_id, platform) AS on_platform FROM person_posts
) USING (person_id)
GROUP BY person_id
