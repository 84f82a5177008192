-- Accounts on different platforms and the number of uncommon texts that both posted.
-- uses: white_space
WITH authors AS (
    SELECT DISTINCT platform, alias, trim(post, (FROM white_space)) AS text
    FROM activity
    WHERE alias IS NOT NULL
), uncommon AS (
    SELECT * FROM authors WHERE text != '' QUALIFY count(*) OVER (PARTITION BY text) <= 10
)
SELECT a.platform AS platform_a, a.alias AS alias_a, b.platform AS platform_b, b.alias AS alias_b,
    count(*) AS shared_texts
FROM uncommon AS a JOIN uncommon AS b ON a.text = b.text AND a.platform < b.platform
GROUP BY ALL
