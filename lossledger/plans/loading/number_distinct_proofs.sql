SELECT row_number() OVER (ORDER BY proof) AS id, proof
FROM (SELECT DISTINCT trim(loss_proof, ' ') AS proof FROM snapshot_rows WHERE loss_proof IS NOT NULL)
