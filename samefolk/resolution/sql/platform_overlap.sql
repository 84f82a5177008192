-- The persons that every two platforms have in common.
-- uses: members
WITH present AS (
    SELECT platform, list(DISTINCT person_id) AS persons FROM members GROUP BY platform
)
SELECT a.platform AS platform_a, b.platform AS platform_b,
    len(a.persons) AS persons_a, len(b.persons) AS persons_b,
    len(list_intersect(a.persons, b.persons)) AS persons_both,
    persons_both / (persons_a + persons_b - persons_both) AS overlap
FROM present AS a JOIN present AS b ON a.platform < b.platform
