-- Every stored vector with its master id and whether it has a direction.
SELECT *, md5(concat(alias, bio, email, region, city)) AS master_id,
    coalesce(len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
        AND len([x FOR x IN embedding IF x != 0]) > 0, false) AS usable
FROM profile_vectors
