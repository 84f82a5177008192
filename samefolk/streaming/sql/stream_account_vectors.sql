-- Every account's word-hashing vector once the stream has caught up.
SELECT platform, alias, n_posts, [
    coalesce(list_sum([if(h < 2147483648, 1, -1) FOR h IN hashes IF h % 128 = cell]), 0)::DOUBLE
    FOR cell IN range(128)] AS embedding
FROM (
    SELECT platform, alias, count(*) AS n_posts, [('0x' || md5(token)[:8])::BIGINT
        FOR token IN regexp_extract_all(lower(string_agg(post, ' ')), '[\pL\pN]+')] AS hashes
    FROM activity
    WHERE alias IS NOT NULL AND post IS NOT NULL
    GROUP BY platform, alias)
