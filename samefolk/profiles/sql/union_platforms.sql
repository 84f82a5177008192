-- The five platform views in one table.
-- uses: platform_views, platforms
SELECT * EXCLUDE (activity_fields) FROM platform_views WHERE platform IN (FROM platforms)
