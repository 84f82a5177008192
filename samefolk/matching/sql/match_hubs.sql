-- Records that are the best match of several records of one other platform.
-- uses: best_matches
SELECT hub.record_id, hub.platform, hub.alias, count(*) AS n_choosers,
    count(DISTINCT chooser.platform) AS n_platforms,
    count(*) FILTER (distance >= 0.3) AS n_far, avg(distance) AS avg_distance
FROM records AS hub
JOIN best_matches AS chooser ON match_id = hub.record_id AND chooser.platform != hub.platform
GROUP BY hub.record_id, hub.platform, hub.alias
HAVING n_choosers > n_platforms
