-- Each account's latest applicable update.
SELECT *
FROM profile_updates
WHERE alias IS NOT NULL AND change_type IN ('upsert', 'delete')
QUALIFY row_number() OVER (
    PARTITION BY platform, alias ORDER BY changed_at DESC, update_id DESC) = 1
