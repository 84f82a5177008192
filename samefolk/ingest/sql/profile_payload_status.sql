-- Whether each profile payload can be used.
-- uses: profile_documents, payload_missing_keys
SELECT DISTINCT payload_id, figure, attempt,
    CASE WHEN coalesce(payload, '') = '' THEN 'empty'
         WHEN payload_id NOT IN (SELECT payload_id FROM profile_documents) THEN 'malformed'
         WHEN payload_id IN (SELECT payload_id FROM payload_missing_keys) THEN 'incomplete'
         ELSE 'valid' END AS status
FROM profile_payloads
