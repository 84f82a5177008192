-- The share of a person's other records among a record's 5 and 50 nearest.
-- uses: labelled_distances
WITH shares AS (
    SELECT platform, avg((place <= 5)::INT) AS at_5, avg((place <= 50)::INT) AS at_50
    FROM labelled_distances
    WHERE match_label = label AND match_id != record_id
    GROUP BY record_id, platform
)
SELECT platform, count(*) AS n_queries, avg(at_5) AS recall_at_5, avg(at_50) AS recall_at_50,
    count(*) FILTER (at_50 = 0) AS n_lost
FROM shares
GROUP BY platform
