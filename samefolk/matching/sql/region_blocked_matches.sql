-- Best matches on other platforms within the same known region.
-- uses: distances, white_space
WITH located AS (
    SELECT record_id, lower(trim(region, (FROM white_space))) AS block FROM records
)
SELECT a.record_id, match_platform AS platform, block, match_id, distance
FROM located AS a
JOIN located AS b USING (block)
JOIN distances ON distances.record_id = a.record_id AND match_id = b.record_id
WHERE block NOT IN ('', 'unknown region') AND distances.platform != match_platform
QUALIFY row_number() OVER (PARTITION BY a.record_id, match_platform ORDER BY distance, match_id) = 1
