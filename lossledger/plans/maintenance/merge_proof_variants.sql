WITH addresses AS (
    SELECT id, trim(proof, ' ' || chr(9)) AS link,
           CASE WHEN regexp_matches(link, '^[Hh][Tt][Tt][Pp][Ss]?://')
                THEN split_part(link[strpos(link, '://') + 3:], '#', 1) END AS address,
           regexp_extract(address, '^[^/?]*') AS authority,
           translate(authority, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               || address[length(authority) + 1:] AS lowered
    FROM stored_proofs
), kept AS (
    SELECT id, rtrim(regexp_replace(lowered, '^www\.', ''), '/') AS canonical,
           CASE WHEN canonical IS NULL THEN id ELSE min(id) OVER (PARTITION BY canonical) END AS kept_id
    FROM addresses
)
SELECT kept.*, count(proof_id) FILTER (id <> kept_id) AS n_repointed
FROM kept LEFT JOIN stored_losses ON proof_id = id
GROUP BY ALL
