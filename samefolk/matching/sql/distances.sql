-- Every ordered pair of records, with the match's rank overall and on its own platform.
-- uses: records
SELECT q.record_id, q.platform, q.master_id, b.record_id AS match_id, b.platform AS match_platform,
    abs(round(1 - list_cosine_similarity(q.embedding, b.embedding), 9)) AS distance,
    row_number() OVER (PARTITION BY q.record_id ORDER BY distance, b.record_id) AS place,
    row_number() OVER (PARTITION BY q.record_id, b.platform ORDER BY distance, b.record_id) AS rank
FROM records AS q, records AS b
