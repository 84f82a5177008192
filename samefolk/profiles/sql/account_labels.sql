-- The accounts whose profiles name exactly one person.
SELECT platform, alias, min(original_figure) AS label
FROM profiles
WHERE alias IS NOT NULL
GROUP BY platform, alias
HAVING count(DISTINCT original_figure) = 1
