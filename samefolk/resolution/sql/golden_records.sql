-- Each person with the surviving value of every attribute.
-- uses: members, white_space
WITH cells AS (
    SELECT person_id, record_id, embedded_at, attribute, trim(raw, (FROM white_space)) AS value
    FROM members UNPIVOT (raw FOR attribute IN (alias, bio, email, region, city))
), ballots AS (
    SELECT *, count(*) OVER (PARTITION BY person_id, attribute, lower(value)) AS votes
    FROM cells
    WHERE lower(value) NOT IN ('', 'unknown region', 'unknown city')
), survivors AS (
    SELECT person_id, attribute, last(value ORDER BY votes, embedded_at, record_id) AS value
    FROM ballots
    GROUP BY person_id, attribute
)
SELECT person_id, count(DISTINCT record_id) AS n_records,
    count(DISTINCT platform) AS platform_count,
    max(value) FILTER (attribute = 'alias') AS alias,
    max(value) FILTER (attribute = 'bio') AS bio,
    max(value) FILTER (attribute = 'email') AS email,
    max(value) FILTER (attribute = 'region') AS region,
    max(value) FILTER (attribute = 'city') AS city
FROM members LEFT JOIN survivors USING (person_id)
GROUP BY person_id
