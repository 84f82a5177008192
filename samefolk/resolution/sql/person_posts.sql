-- Every activity row under each person who holds its account.
-- uses: members
SELECT *
FROM (SELECT DISTINCT person_id, platform, alias FROM members) JOIN activity USING (platform, alias)
