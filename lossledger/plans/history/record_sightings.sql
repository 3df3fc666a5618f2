-- One row per record and snapshot: that with the least fate and proof id.
SELECT *, dense_rank() OVER (ORDER BY conflict, party, category_name, type_name, loss_id) AS record_no
FROM stored_losses
QUALIFY row_number() OVER (
    PARTITION BY as_of, conflict, party, category_name, type_name, loss_id
    ORDER BY loss_type, proof_id NULLS LAST) = 1
