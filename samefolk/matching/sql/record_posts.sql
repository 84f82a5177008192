-- The number of activity rows of each record's account.
-- uses: records
SELECT record_id AS match_id, count(activity.platform) AS posts
FROM records LEFT JOIN activity USING (platform, alias)
GROUP BY record_id
