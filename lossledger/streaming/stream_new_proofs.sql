SELECT trim(loss_proof, ' ') AS proof,
       min(arrived_at) AS first_arrived_at,
       first(file_path ORDER BY arrived_at, file_path) AS first_file,
       count(*) AS n_rows
FROM snapshot_rows ANTI JOIN stored_proofs ON stored_proofs.proof = trim(loss_proof, ' ')
WHERE loss_proof IS NOT NULL
GROUP BY ALL
