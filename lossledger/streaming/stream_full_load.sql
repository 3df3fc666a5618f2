SELECT as_of, conflict, party, category_name, type_name, loss_id, loss_type,
       loss_proof AS proof, loss_proof IS NOT NULL AND proof_id IS NULL AS proof_is_new
FROM {{linked_items}}
