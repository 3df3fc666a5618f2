SELECT conflict, party, category_name, type_name, loss_id, as_of, loss_type, proof_id, proof
FROM {{record_sightings}} LEFT JOIN stored_proofs ON id = proof_id
QUALIFY as_of = max(as_of) OVER (PARTITION BY conflict, party)
