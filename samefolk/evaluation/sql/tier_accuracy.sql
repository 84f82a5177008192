-- Per grade, the labelled records that have a winner with another label.
-- uses: labelled_distances, record_grades
SELECT confidence_score, count(DISTINCT record_id) AS n_masters,
    count(DISTINCT record_id) FILTER (match_label != label) AS n_mixed,
    1 - n_mixed / n_masters AS pure_share
FROM labelled_distances JOIN record_grades USING (record_id)
WHERE rank = 1
GROUP BY confidence_score
