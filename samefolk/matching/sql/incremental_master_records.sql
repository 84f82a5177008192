-- Every master record, and how it differs from the one over the old records alone.
-- uses: master_records, old_records
WITH old_winners AS (
    SELECT master_id, match_platform, first(match_id ORDER BY distance, match_id) AS match_id
    FROM distances
    WHERE record_id IN (FROM old_records) AND match_id IN (FROM old_records)
    GROUP BY master_id, match_platform
), old_masters AS (
    SELECT master_id, list(match_id ORDER BY match_platform) AS old_ids
    FROM old_winners
    GROUP BY master_id
)
SELECT master_id, winner_ids, platform_count, avg_match_distance, confidence_score,
    CASE WHEN old_ids IS NULL THEN 'new' WHEN old_ids != winner_ids THEN 'changed'
         ELSE 'same' END AS change
FROM master_records LEFT JOIN old_masters USING (master_id)
