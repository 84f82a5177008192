-- The profiles without a text, and why.
-- uses: unified_profiles
SELECT platform, alias, bio, email, region, city,
    concat_ws(',', if(alias IS NULL, 'alias', NULL), if(bio IS NULL, 'bio', NULL),
        if(email IS NULL, 'email', NULL), if(region IS NULL, 'region', NULL),
        if(city IS NULL, 'city', NULL)) AS null_attributes,
    post_count > 0 AS has_posts
FROM unified_profiles
WHERE content IS NULL
