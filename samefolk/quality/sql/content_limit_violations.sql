-- Accounts with overlong posts or bios.
WITH sized(platform, alias, kind, size, allowed) AS (
    SELECT platform, alias, 'post', length(post), if(platform = 'Twitter', 280, 500) FROM activity
    UNION ALL
    SELECT platform, alias, 'bio', len(regexp_extract_all(bio, '[^\t-\r\x85\pZ]+')), 50
    FROM profiles
)
SELECT platform, alias, kind, count(*) AS n_too_long, max(size) AS longest
FROM sized
WHERE size > allowed
GROUP BY ALL
