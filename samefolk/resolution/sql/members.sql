-- Every record with the id of its person.
-- uses: links
WITH RECURSIVE reach(record_id, origin) AS (
    SELECT record_id, record_id FROM records
    UNION
    SELECT match_id, origin FROM reach JOIN links USING (record_id) WHERE origin < match_id
)
SELECT *
FROM records JOIN (SELECT record_id, min(origin) AS person_id FROM reach GROUP BY record_id)
    USING (record_id)
