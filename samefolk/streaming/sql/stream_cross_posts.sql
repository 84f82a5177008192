-- The echoes between every two accounts once the stream has caught up.
-- uses: white_space
WITH postings AS (
    SELECT DISTINCT platform, alias, post, date
    FROM activity
    WHERE alias IS NOT NULL AND trim(post, (FROM white_space)) != ''
)
SELECT a.platform AS platform_a, a.alias AS alias_a, b.platform AS platform_b, b.alias AS alias_b,
    count(*) AS n_echoes, min(least(a.date, b.date)) AS first_date
FROM postings AS a JOIN postings AS b USING (post)
WHERE a.platform < b.platform AND abs(epoch_us(a.date) - epoch_us(b.date)) <= 1800e6
GROUP BY ALL
