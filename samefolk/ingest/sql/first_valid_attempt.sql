-- Each person's first valid payload among three attempts, or nulls.
-- uses: profile_payload_status
SELECT e.figure, e.field, p.attempt, p.payload_id
FROM entities AS e
LEFT JOIN profile_payload_status AS p
    ON p.figure = e.figure AND p.status = 'valid' AND p.attempt BETWEEN 1 AND 3
QUALIFY row_number() OVER (PARTITION BY e.figure ORDER BY p.attempt, p.payload_id) = 1
