-- The stamped items with the smallest stored id of their link.
SELECT items.*, proof_id
FROM {{stamped_items}} AS items
LEFT JOIN (SELECT proof, min(id) AS proof_id FROM stored_proofs GROUP BY proof) ON proof = loss_proof
