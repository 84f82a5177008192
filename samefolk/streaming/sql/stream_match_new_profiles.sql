-- The decision on every new record once the stream has caught up.
-- uses: distances, old_records
SELECT record_id, records.platform, match_id, distance,
    CASE WHEN distance < 0.2 THEN 'link' WHEN distance < 0.3 THEN 'review'
         ELSE 'new' END AS decision
FROM records
ANTI JOIN old_records USING (record_id)
LEFT JOIN (FROM distances WHERE match_id IN (FROM old_records)) USING (record_id)
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY distance, match_id) = 1
