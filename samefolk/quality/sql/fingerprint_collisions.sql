-- Master ids borne by several rows.
-- uses: checked_vectors
SELECT master_id, count(*) AS n_records, count(DISTINCT platform) AS n_platforms,
    count(DISTINCT (alias, bio, email, region, city)) AS n_attribute_sets,
    count(DISTINCT embedding) FILTER (usable) AS n_probes
FROM checked_vectors
GROUP BY master_id
HAVING n_records > 1
