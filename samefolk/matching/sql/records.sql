-- The rows with a usable vector, scaled so that its squares neither overflow nor vanish.
-- uses: checked_vectors
SELECT * REPLACE ([x / peak FOR x IN embedding] AS embedding)
FROM (SELECT *, list_max([abs(x) FOR x IN embedding]) AS peak FROM checked_vectors WHERE usable)
