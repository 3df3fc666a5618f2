WITH offered AS (
    SELECT DISTINCT trim(loss_proof, ' ') AS proof
    FROM snapshot_rows SEMI JOIN {{accepted_files}} USING (file_path)
    WHERE loss_proof IS NOT NULL
)
SELECT proof,
       coalesce(stored_id, (SELECT greatest(max(id), 0) FROM stored_proofs)
                           + row_number() OVER (PARTITION BY stored_id ORDER BY proof)) AS id,
       stored_id
FROM offered LEFT JOIN (SELECT proof, min(id) AS stored_id FROM stored_proofs GROUP BY ALL) USING (proof)
