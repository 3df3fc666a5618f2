SELECT id, proof, NOT bool_or(loss_proof = proof) AS needs_trim
FROM stored_proofs JOIN snapshot_rows ON proof = trim(loss_proof, ' ')
GROUP BY id, proof
