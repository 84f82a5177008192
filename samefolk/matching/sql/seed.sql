-- The first record whose alias contains the sample search text.
-- uses: records
SELECT record_id, alias
FROM records
WHERE contains(lower(alias), 'aturing')
ORDER BY record_id
LIMIT 1
