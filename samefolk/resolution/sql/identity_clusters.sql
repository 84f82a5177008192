-- Every record with its person and that person's size.
-- uses: members
SELECT record_id, platform, person_id, count(*) OVER person AS person_size,
    count(DISTINCT platform) OVER person AS platform_count
FROM members
WINDOW person AS (PARTITION BY person_id)
