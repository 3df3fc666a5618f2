WITH findings AS (
    SELECT 'summary' AS table_name, 'unique' AS constraint_kind,
           'as_of,conflict,party,category_name' AS column_names,
           count(*) - count(DISTINCT (as_of, conflict, party, category_name)) AS n_violations
    FROM stored_summary WHERE category_name IS NOT NULL
    UNION ALL SELECT 'proofs', 'not_null', 'id', count(*) - count(id) FROM stored_proofs
    UNION ALL SELECT 'proofs', 'not_null', 'proof', count(*) - count(proof) FROM stored_proofs
    UNION ALL SELECT 'proofs', 'unique', 'id', count(id) - count(DISTINCT id) FROM stored_proofs
    UNION ALL SELECT 'proofs', 'unique', 'proof', count(proof) - count(DISTINCT proof)
    FROM stored_proofs
    UNION ALL
    SELECT 'loss_item', 'not_null',
           unnest(['as_of', 'conflict', 'party', 'category_name', 'type_name', 'loss_id']),
           unnest([count(*) - count(as_of), count(*) - count(conflict), count(*) - count(party),
                   count(*) - count(category_name), count(*) - count(type_name),
                   count(*) - count(loss_id)])
    FROM stored_losses
    UNION ALL
    SELECT 'loss_item', 'unique', 'as_of,conflict,party,category_name,type_name,loss_id',
           count(*) - count(DISTINCT (as_of, conflict, party, category_name, type_name, loss_id))
    FROM stored_losses WHERE category_name IS NOT NULL AND type_name IS NOT NULL
    UNION ALL
    SELECT 'loss_item', 'foreign_key', 'proof_id', count(proof_id)
    FROM stored_losses ANTI JOIN stored_proofs ON proof_id = id
)
SELECT * FROM findings
