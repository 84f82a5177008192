-- How often the nearest record on another platform is the same person.
-- uses: labelled_distances
WITH picks AS (
    SELECT *, bool_or(match_label = label) OVER (PARTITION BY record_id, match_platform) AS findable
    FROM labelled_distances
    QUALIFY rank = 1 AND platform != match_platform
)
SELECT platform AS query_platform, match_platform, count(*) AS n_queries,
    count(*) FILTER (findable) AS n_findable, count(*) FILTER (match_label = label) AS n_correct,
    count(*) FILTER (match_label IS NULL) AS n_unlabelled,
    n_correct / nullif(n_findable, 0) AS accuracy
FROM picks
GROUP BY platform, match_platform
