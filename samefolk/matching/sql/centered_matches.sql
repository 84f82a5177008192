-- Best matches on other platforms after taking out each platform's mean direction.
-- uses: records
WITH cells AS (
    SELECT record_id, platform, cell,
        embedding[cell] / sqrt(list_dot_product(embedding, embedding)) AS value,
        value - avg(value) OVER (PARTITION BY platform, cell) AS centred
    FROM records, range(1, 65) AS cells(cell)
), centred AS (
    SELECT record_id, platform, list(centred ORDER BY cell) AS vector
    FROM cells
    GROUP BY record_id, platform
    HAVING sqrt(sum(centred * centred)) >= 1e-9
)
SELECT q.record_id, b.platform, b.record_id AS match_id,
    abs(round(1 - list_cosine_similarity(q.vector, b.vector), 9)) AS distance
FROM centred AS q JOIN centred AS b ON q.platform != b.platform
QUALIFY row_number() OVER (PARTITION BY q.record_id, b.platform ORDER BY distance, match_id) = 1
