-- Every profile with its posts nested in date order; without posts, an entry of nulls per row.
SELECT platform, alias, bio, email, region, city,
    list(struct_pack(post, likes, shares, comments, date) ORDER BY date NULLS FIRST,
        post NULLS FIRST, likes NULLS FIRST, shares NULLS FIRST, comments NULLS FIRST
    ) AS activities,
    CASE platform WHEN 'GitHub' THEN 'repository,stars,forks,issues,date'
                  WHEN 'Instagram' THEN 'caption,likes,saves,comments,date'
                  ELSE 'post,likes,shares,comments,date' END AS activity_fields
FROM profiles LEFT JOIN activity USING (platform, alias)
GROUP BY platform, alias, bio, email, region, city
