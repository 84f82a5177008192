-- The profiles whose word-hashing vector has a direction, with the ids derived from them.
-- uses: profile_embeddings
SELECT * REPLACE ([x FOR x IN embedding] AS embedding),
    sha256(to_json(struct_pack(platform, alias, bio, email, region, city))) AS record_id,
    md5(concat(alias, bio, email, region, city)) AS master_id
FROM profile_embeddings
WHERE len([x FOR x IN embedding IF x != 0]) > 0
