SELECT (4 - bit_count(grouping(conflict, party, category_name, type_name)))::INT AS grouped_by,
       conflict, party, category_name, type_name,
       count(*) AS n_records, count(DISTINCT proof_id) AS n_proofs
FROM {{current_losses}}
GROUP BY ROLLUP (conflict, party, category_name, type_name)
