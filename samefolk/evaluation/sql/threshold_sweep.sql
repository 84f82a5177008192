-- Pair precision and recall at ten thresholds.
-- uses: labelled_distances
SELECT step::INT AS step, step / 20 AS threshold,
    count(*) FILTER (distance < step / 20) AS n_linked,
    count(*) FILTER (distance < step / 20 AND match_label = label) AS n_true_linked,
    count(*) FILTER (match_label = label) AS n_true,
    n_true_linked / nullif(n_linked, 0) AS pair_precision,
    n_true_linked / nullif(n_true, 0) AS pair_recall
FROM range(1, 11) AS steps(step)
LEFT JOIN labelled_distances ON record_id < match_id AND match_label IS NOT NULL
GROUP BY steps.step
