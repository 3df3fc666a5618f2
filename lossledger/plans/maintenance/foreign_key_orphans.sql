SELECT * FROM stored_losses ANTI JOIN stored_proofs ON id = proof_id WHERE proof_id IS NOT NULL
