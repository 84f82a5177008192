-- Each load line with the last value of each of its keys; one row of nulls if it has none.
WITH lines AS (
    SELECT DISTINCT line_id, platform, kind,
        CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') AND NOT regexp_matches(
                regexp_replace(line, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
             THEN TRY_CAST(line AS JSON) END AS document
    FROM load_lines
), members AS (
    SELECT line_id, member.key, member.type, member.value ->> '$' AS value
    FROM lines, json_each(document) AS member
    QUALIFY row_number() OVER (PARTITION BY line_id, member.key ORDER BY member.id DESC) = 1
)
SELECT line_id, platform, kind, document IS NULL AS malformed, key, type, value
FROM lines LEFT JOIN members USING (line_id)
