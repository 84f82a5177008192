-- The post of every usable payload.
-- uses: judged_posts
SELECT payload_id, platform, alias, post, received_at FROM judged_posts WHERE outcome = 'kept'
