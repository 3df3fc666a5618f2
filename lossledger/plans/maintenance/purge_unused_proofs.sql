SELECT id, proof
FROM stored_proofs
ANTI JOIN stored_losses ON proof_id = id
ANTI JOIN snapshot_rows ON trim(loss_proof, ' ') = proof
