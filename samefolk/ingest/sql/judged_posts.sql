-- Each post payload once, with its post, its outcome and its number of deliveries.
-- uses: white_space
WITH cleaned AS (
    SELECT *, count(*) AS deliveries,
        trim(replace(replace(payload, '```json', ''), '```', ''), (FROM white_space)) AS body
    FROM post_payloads
    GROUP BY payload_id, platform, alias, payload, received_at
), documents AS (
    SELECT payload_id, TRY_CAST(body AS JSON) AS document
    FROM cleaned
    WHERE json_valid(body) AND NOT regexp_matches(
        regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
), texts AS (
    SELECT payload_id,
        CASE WHEN member.type = 'VARCHAR'
             THEN trim(member.value ->> '$', (FROM white_space)) END AS post
    FROM documents, json_each(document) AS member
    WHERE member.key = 'post'
    QUALIFY row_number() OVER (PARTITION BY payload_id ORDER BY member.id DESC) = 1
)
SELECT payload_id, platform, alias, post, received_at, deliveries,
    CASE WHEN coalesce(payload, '') = '' THEN 'empty'
         WHEN documents.payload_id IS NULL THEN 'malformed'
         WHEN post IS NULL THEN 'no_post'
         WHEN post = '' THEN 'blank'
         ELSE 'kept' END AS outcome
FROM cleaned LEFT JOIN documents USING (payload_id) LEFT JOIN texts USING (payload_id)
