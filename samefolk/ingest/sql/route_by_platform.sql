-- The rows and distinct aliases of each platform's dimension and fact table.
-- uses: platforms
SELECT lower(platform) || '_dimension' AS table_name,
    count(profiles.platform) AS row_count, count(DISTINCT alias) AS alias_count
FROM platforms LEFT JOIN profiles USING (platform)
GROUP BY platform
UNION ALL
SELECT lower(platform) || '_fact', count(activity.platform), count(DISTINCT alias)
FROM platforms LEFT JOIN activity USING (platform)
GROUP BY platform
