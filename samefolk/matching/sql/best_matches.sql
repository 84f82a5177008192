-- Each record's nearest on every platform.
-- uses: distances
SELECT record_id, platform, match_platform, match_id, distance FROM distances WHERE rank = 1
