WITH hosts AS (
    SELECT id, regexp_extract(proof, '^[Hh][Tt][Tt][Pp][Ss]?://([^/:?#]*)', 1) AS written,
           translate(written, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM stored_proofs
)
SELECT nullif(regexp_replace(lowered, '^www\.', ''), '') AS host,
       count(DISTINCT id) AS n_proofs,
       count(DISTINCT proof_id) AS n_cited_proofs,
       count(proof_id) AS n_citations,
       count(DISTINCT (conflict, party)) FILTER (proof_id IS NOT NULL) AS n_lists
FROM hosts LEFT JOIN stored_losses ON proof_id = id
GROUP BY ALL
