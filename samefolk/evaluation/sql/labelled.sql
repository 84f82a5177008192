-- The records whose person is known.
-- uses: records, account_labels
SELECT record_id, platform, label FROM records JOIN account_labels USING (platform, alias)
