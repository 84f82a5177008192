-- Every profile with the one text that stands for it.
SELECT platform, alias, bio, email, region, city, count(post) AS post_count,
    platform || ' ' || alias || ' ' || bio || ' ' || email || ' ' || region || ' ' || city || ' '
        || string_agg(post, ' ' ORDER BY date NULLS FIRST, post) AS content
FROM profiles LEFT JOIN activity USING (platform, alias)
GROUP BY platform, alias, bio, email, region, city
