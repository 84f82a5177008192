-- The stored posts once the stream has caught up.
-- uses: ingest_posts
SELECT * FROM ingest_posts
