-- The profiles after merging the change feed.
-- uses: deciding_updates, account_labels
SELECT platform, alias, bio, original_figure, email, region, city, NULL::BIGINT AS update_id
FROM profiles ANTI JOIN deciding_updates USING (platform, alias)
UNION ALL
SELECT platform, alias, bio, label, email, region, city, update_id
FROM deciding_updates LEFT JOIN account_labels USING (platform, alias)
WHERE change_type = 'upsert'
