-- The usable and the broken vectors of each platform.
-- uses: records
WITH judged AS (
    SELECT v.platform, record_id, peak * sqrt(list_dot_product(r.embedding, r.embedding)) AS norm,
        CASE WHEN v.embedding IS NULL THEN 'null'
             WHEN len(v.embedding) = 0 THEN 'empty'
             WHEN len(v.embedding) != 64 THEN 'wrong_length'
             WHEN len([x FOR x IN v.embedding IF isfinite(x)]) < 64 THEN 'not_finite'
             WHEN r.record_id IS NULL THEN 'zero'
             ELSE 'usable' END AS state
    FROM profile_vectors AS v LEFT JOIN records AS r USING (record_id)
)
SELECT platform, state, count(*) AS n_records, min(record_id) AS first_record_id,
    min(norm) AS min_norm, avg(norm) AS avg_norm, max(norm) AS max_norm
FROM judged
GROUP BY ALL
