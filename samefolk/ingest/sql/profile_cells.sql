-- What each well-formed profile payload holds for every required platform and attribute.
-- uses: profile_documents, platforms
WITH sections AS (
    SELECT payload_id, member.key AS platform, member.value AS section
    FROM profile_documents, json_each(document) AS member
    QUALIFY row_number() OVER (PARTITION BY payload_id, member.key ORDER BY member.id DESC) = 1
), cells AS (
    SELECT payload_id, platform, member.key AS attribute, member.value ->> '$' AS value
    FROM sections, json_each(section) AS member
    QUALIFY row_number() OVER (
        PARTITION BY payload_id, platform, member.key ORDER BY member.id DESC) = 1
)
SELECT payload_id, platform, attribute, cells.value,
    CASE WHEN sections.platform IS NULL THEN 'no_platform'
         WHEN json_type(section) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
         WHEN cells.attribute IS NULL THEN 'no_key' END AS reason
FROM profile_documents
CROSS JOIN platforms
CROSS JOIN unnest(['alias', 'bio', 'email', 'region', 'city']) AS required(attribute)
LEFT JOIN sections USING (payload_id, platform)
LEFT JOIN cells USING (payload_id, platform, attribute)
