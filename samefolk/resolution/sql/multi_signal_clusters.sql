-- Persons formed by vector links and by uncommon shared addresses.
-- uses: links, white_space
WITH RECURSIVE addressed AS (
    SELECT record_id, address
    FROM (SELECT *, lower(trim(email, (FROM white_space))) AS address FROM profile_vectors)
    WHERE regexp_full_match(address, '[^@\t-\r\x85\pZ]+@[^@\t-\r\x85\pZ]+')
    QUALIFY count(*) OVER (PARTITION BY address) <= 10
), edges AS (
    SELECT record_id, match_id FROM links
    UNION ALL
    SELECT a.record_id, b.record_id FROM addressed AS a JOIN addressed AS b USING (address)
), reach(record_id, origin) AS (
    SELECT record_id, record_id FROM profile_vectors
    UNION
    SELECT match_id, origin FROM reach JOIN edges USING (record_id) WHERE origin < match_id
)
SELECT *, count(*) OVER (PARTITION BY person_id) AS person_size
FROM (SELECT record_id, min(origin) AS person_id FROM reach GROUP BY record_id)
