-- Every profile row with each of its posts, or with nulls.
SELECT platform, alias, bio, email, region, city, post, likes, shares, comments, date
FROM profiles LEFT JOIN activity USING (platform, alias)
