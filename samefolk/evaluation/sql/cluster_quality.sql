-- The resolved persons scored against the known identities.
-- uses: members, labelled
WITH scored AS (
    SELECT person_id, label, count(*) OVER (PARTITION BY person_id, label) AS overlap,
        count(*) OVER (PARTITION BY person_id) AS in_person,
        count(*) OVER (PARTITION BY label) AS with_label
    FROM members JOIN labelled USING (record_id)
)
SELECT count(*) AS n_labelled, avg(overlap / in_person) AS mean_precision,
    avg(overlap / with_label) AS mean_recall,
    count(DISTINCT person_id) FILTER (overlap < in_person) AS n_mixed_persons,
    count(DISTINCT label) FILTER (overlap < with_label) AS n_split_labels
FROM scored
