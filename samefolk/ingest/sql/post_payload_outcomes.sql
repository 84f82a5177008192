-- Post payloads and their deliveries by platform, month and outcome.
-- uses: judged_posts
SELECT platform, date_trunc('month', received_at)::DATE AS month, outcome,
    count(*) AS n_payloads, sum(deliveries)::BIGINT AS n_deliveries
FROM judged_posts
GROUP BY ALL
