-- The sample person's closest profile on each platform, whenever the vectors were made.
-- uses: embed_and_look_up
FROM embed_and_look_up
