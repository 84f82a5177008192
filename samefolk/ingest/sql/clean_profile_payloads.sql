-- Each profile payload without Markdown fences and with its white space collapsed.
-- uses: white_space
SELECT DISTINCT payload_id, figure, attempt,
    regexp_replace(
        regexp_replace(trim(payload, (FROM white_space)),
            '```json[\t-\r\x85\pZ]*|[\t-\r\x85\pZ]*```', '', 'g'),
        '[\t-\r\x85\pZ]+', ' ', 'g') AS cleaned
FROM profile_payloads
