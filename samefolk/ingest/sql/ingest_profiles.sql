-- One profile per person and platform, from the first valid payload or the fallback.
-- uses: first_valid_attempt, profile_cells, platforms
SELECT figure AS original_figure, platform,
    max(value) FILTER (attribute = 'alias') AS alias,
    max(value) FILTER (attribute = 'bio') AS bio,
    max(value) FILTER (attribute = 'email') AS email,
    max(value) FILTER (attribute = 'region') AS region,
    max(value) FILTER (attribute = 'city') AS city,
    attempt
FROM first_valid_attempt JOIN profile_cells USING (payload_id)
GROUP BY figure, platform, attempt
UNION ALL
SELECT figure, platform, figure || ' on ' || platform,
    'Fictional bio for ' || figure || ', an expert in ' || field || '.',
    replace(lower(figure), ' ', '.') || '@' || lower(platform) || '.com',
    'Unknown Region', 'Unknown City', NULL
FROM first_valid_attempt, platforms
WHERE attempt IS NULL
