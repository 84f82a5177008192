-- Each person's dated posts in order.
-- uses: person_posts
SELECT person_id, row_number() OVER person AS seq, platform, alias, post, date,
    (epoch_us(date) - epoch_us(lag(date) OVER person)) / 1e6 AS gap_seconds
FROM person_posts
WHERE date IS NOT NULL
WINDOW person AS (PARTITION BY person_id ORDER BY date, platform, alias, post NULLS FIRST)
