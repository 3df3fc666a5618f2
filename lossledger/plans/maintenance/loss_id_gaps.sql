WITH numbered AS (
    SELECT *, lag(loss_id, 1, 0) OVER (
        PARTITION BY as_of, conflict, party, category_name, type_name ORDER BY loss_id) AS below
    FROM stored_losses
    WHERE loss_id > 0
)
SELECT as_of, conflict, party, category_name, type_name,
       below + 1 AS gap_from, loss_id - 1 AS gap_to, (loss_id - below - 1)::BIGINT AS n_missing
FROM numbered
WHERE loss_id - below > 1
