-- The ids of the records embedded before December 2024.
-- uses: records
SELECT record_id FROM records WHERE embedded_at < '2024-12-01'
