-- Each person's state once the stream has caught up.
-- uses: profile_payload_status
SELECT figure,
    CASE WHEN bool_or(status = 'valid') THEN 'accepted'
         WHEN count(DISTINCT attempt) = 3 THEN 'fallback' ELSE 'waiting' END AS state,
    count(DISTINCT attempt) AS n_attempts, min(attempt) FILTER (status = 'valid') AS attempt,
    first(payload_id ORDER BY attempt, payload_id) FILTER (status = 'valid') AS payload_id
FROM profile_payload_status
WHERE attempt BETWEEN 1 AND 3
GROUP BY figure
