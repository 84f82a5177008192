-- Persons formed with human verdicts overriding the vector links.
-- uses: distances
WITH RECURSIVE verdicts AS (
    SELECT least(record_a, record_b) AS low, greatest(record_a, record_b) AS high,
        last(is_match ORDER BY logged_at, review_id) AS verdict
    FROM match_reviews
    WHERE is_match IS NOT NULL AND record_a != record_b
    GROUP BY ALL
), edges AS (
    SELECT record_id, match_id
    FROM distances
    LEFT JOIN verdicts ON low = least(record_id, match_id) AND high = greatest(record_id, match_id)
    WHERE coalesce(verdict, distance < 0.2)
), reach(record_id, origin) AS (
    SELECT record_id, record_id FROM records
    UNION
    SELECT match_id, origin FROM reach JOIN edges USING (record_id) WHERE origin < match_id
), persons AS (
    SELECT record_id, min(origin) AS person_id FROM reach GROUP BY record_id
), conflicts AS (
    SELECT person_id, count(*) AS n
    FROM persons AS a JOIN persons AS b USING (person_id)
    JOIN verdicts ON low = a.record_id AND high = b.record_id AND NOT verdict
    GROUP BY person_id
)
SELECT record_id, person_id, count(*) OVER (PARTITION BY person_id) AS person_size,
    coalesce(n, 0) AS n_conflicts
FROM persons LEFT JOIN conflicts USING (person_id)
