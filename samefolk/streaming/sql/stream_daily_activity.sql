-- The daily totals once the stream has caught up.
SELECT platform, date::DATE AS day, count(*) AS n_posts, count(DISTINCT alias) AS n_accounts,
    coalesce(sum(likes), 0)::BIGINT AS likes, coalesce(sum(shares), 0)::BIGINT AS shares,
    coalesce(sum(comments), 0)::BIGINT AS comments
FROM (SELECT DISTINCT * FROM activity WHERE date IS NOT NULL)
GROUP BY ALL
