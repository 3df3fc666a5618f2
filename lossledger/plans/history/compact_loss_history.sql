WITH held AS (
    SELECT *, snapshot_no - row_number() OVER (
        PARTITION BY conflict, party, category_name, type_name, loss_id, loss_type, proof_id
        ORDER BY as_of) AS run
    FROM (SELECT DISTINCT * FROM stored_losses)
    JOIN {{snapshot_calendar}} USING (conflict, party, as_of)
)
SELECT conflict, party, category_name, type_name, loss_id, loss_type, proof_id,
       min(as_of) AS valid_from, arg_max_null(next_as_of, as_of) AS valid_to, count(*) AS n_snapshots
FROM held
GROUP BY conflict, party, category_name, type_name, loss_id, loss_type, proof_id, run
