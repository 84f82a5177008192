-- The cleaned profile payloads that are strict JSON. DuckDB itself allows trailing commas and NaN.
-- uses: clean_profile_payloads
SELECT payload_id, TRY_CAST(cleaned AS JSON) AS document
FROM clean_profile_payloads
WHERE json_valid(cleaned) AND NOT regexp_matches(
    regexp_replace(cleaned, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
