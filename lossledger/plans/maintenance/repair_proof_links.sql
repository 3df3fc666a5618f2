WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY conflict, party, category_name, type_name, loss_id) AS record_no
    FROM stored_losses
), broken AS (
    SELECT * EXCLUDE (loss_type, proof_id), count(*) AS n_broken
    FROM numbered ANTI JOIN stored_proofs ON id = proof_id
    GROUP BY ALL
), sound AS (
    SELECT record_no, as_of AS donor_as_of, min(proof_id) AS new_proof_id
    FROM numbered SEMI JOIN stored_proofs ON id = proof_id
    GROUP BY ALL
), chosen AS (
    SELECT broken.*,
           coalesce(max(donor_as_of) FILTER (donor_as_of <= as_of), min(donor_as_of)) AS donor_as_of
    FROM broken LEFT JOIN sound USING (record_no)
    GROUP BY ALL
)
SELECT * EXCLUDE (record_no) FROM chosen LEFT JOIN sound USING (record_no, donor_as_of)
