WITH citing AS (
    SELECT *, count(DISTINCT party) OVER (PARTITION BY proof_id, conflict) AS n_parties
    FROM {{current_losses}}
    WHERE proof_id IS NOT NULL
)
SELECT proof_id, proof, count(*) AS n_records,
       count(DISTINCT (conflict, party)) AS n_lists,
       count(DISTINCT (category_name, type_name)) AS n_types,
       max(n_parties) > 1 AS both_sides
FROM citing
GROUP BY proof_id, proof
HAVING n_lists > 1 OR n_types > 1
