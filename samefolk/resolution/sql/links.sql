-- The ordered pairs of different records under the link distance.
-- uses: distances
SELECT record_id, match_id FROM distances WHERE distance < 0.2 AND record_id != match_id
