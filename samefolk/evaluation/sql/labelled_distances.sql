-- The distances from each labelled record, with both labels.
-- uses: distances, labelled
SELECT d.*, own.label, other.label AS match_label
FROM distances AS d
JOIN labelled AS own ON own.record_id = d.record_id
LEFT JOIN labelled AS other ON other.record_id = match_id
