-- Per field of expertise, the persons served on each attempt and those who fell back.
-- uses: first_valid_attempt
SELECT field, count(*) AS n_entities,
    count(*) FILTER (attempt = 1) AS n_first,
    count(*) FILTER (attempt = 2) AS n_second,
    count(*) FILTER (attempt = 3) AS n_third,
    count(*) FILTER (attempt IS NULL) AS n_fallback
FROM first_valid_attempt
GROUP BY field
