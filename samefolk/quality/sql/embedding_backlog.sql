-- Profiles to embed, or embed again, and vectors to retire.
-- uses: checked_vectors
SELECT platform, alias, bio, email, region, city,
    CASE WHEN count(record_id) = 0 THEN 'missing'
         WHEN count(record_id) = count(*) THEN 'stale'
         WHEN NOT bool_or(usable) THEN 'failed' END AS state,
    min(record_id) AS record_id
FROM (FROM profiles UNION ALL BY NAME FROM checked_vectors)
GROUP BY platform, alias, bio, email, region, city
HAVING state IS NOT NULL
