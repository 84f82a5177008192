-- The dated versions of every account's attributes.
WITH moments AS (
    SELECT *, CASE change_type WHEN 'upsert' THEN to_json([bio, email, region, city]) END AS state
    FROM profile_updates
    WHERE alias IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY platform, alias, changed_at ORDER BY update_id DESC) = 1
), changes AS (
    SELECT * FROM moments
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY platform, alias ORDER BY changed_at)
)
SELECT platform, alias, count(state) OVER account AS version, bio, email, region, city,
    changed_at AS valid_from, lead(changed_at) OVER account AS valid_to
FROM changes
WINDOW account AS (PARTITION BY platform, alias ORDER BY changed_at)
QUALIFY state IS NOT NULL
