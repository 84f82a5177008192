-- Email addresses that accounts on several platforms use.
-- uses: white_space
WITH users AS (
    SELECT DISTINCT lower(trim(email, (FROM white_space))) AS address, platform, alias
    FROM profiles
    WHERE alias IS NOT NULL
)
SELECT address, count(*) AS n_accounts, count(DISTINCT platform) AS n_platforms,
    min(platform) AS first_platform, first(alias ORDER BY platform, alias) AS first_alias
FROM users
WHERE regexp_full_match(address, '[^@\t-\r\x85\pZ]+@[^@\t-\r\x85\pZ]+')
GROUP BY address
HAVING n_platforms > 1
