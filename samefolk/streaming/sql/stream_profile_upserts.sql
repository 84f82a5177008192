-- The current profiles once the stream has caught up.
-- uses: deciding_updates
SELECT platform, alias, bio, email, region, city,
    md5(concat(alias, bio, email, region, city)) AS master_id, update_id, changed_at
FROM deciding_updates
WHERE change_type = 'upsert'
