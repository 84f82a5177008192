-- Accounts with several profile rows.
SELECT platform, alias, count(*) AS n_rows,
    count(DISTINCT (bio, email, region, city)) AS n_variants,
    count(DISTINCT original_figure) AS n_figures, coalesce(max(posts), 0) AS n_posts,
    (n_rows - 1) * n_posts AS surplus_entries
FROM profiles
LEFT JOIN (SELECT platform, alias, count(*) AS posts FROM activity GROUP BY ALL)
    USING (platform, alias)
WHERE alias IS NOT NULL
GROUP BY platform, alias
HAVING n_rows > 1
