-- What became of the persons of the old records once the new ones were added.
-- uses: members, old_records
WITH RECURSIVE old_reach(record_id, origin) AS (
    SELECT record_id, record_id FROM old_records
    UNION
    SELECT match_id, origin
    FROM old_reach JOIN links USING (record_id)
    WHERE origin < match_id AND match_id IN (FROM old_records)
), both_ids AS (
    SELECT person_id, min(origin) AS old_person_id
    FROM members LEFT JOIN old_reach USING (record_id)
    GROUP BY record_id, person_id
), totals AS (
    SELECT person_id, count(*) AS new_size, count(DISTINCT old_person_id) AS old_persons
    FROM both_ids
    GROUP BY person_id
)
SELECT person_id, old_person_id, count(old_person_id) AS old_size, new_size,
    CASE WHEN old_persons = 0 THEN 'new' WHEN old_persons > 1 THEN 'merged'
         WHEN new_size > old_size THEN 'grown' ELSE 'same' END AS change
FROM both_ids JOIN totals USING (person_id)
WHERE old_person_id IS NOT NULL OR old_persons = 0
GROUP BY person_id, old_person_id, new_size, old_persons
