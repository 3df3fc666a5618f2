SELECT *, concat_ws(',',
    CASE WHEN category_name IS NULL THEN 'category_name' END,
    CASE WHEN type_name IS NULL THEN 'type_name' END,
    CASE WHEN loss_id IS NULL THEN 'loss_id' END,
    CASE WHEN loss_type IS NULL THEN 'loss_type' END,
    CASE WHEN proof_id IS NULL THEN 'proof_id' END) AS null_columns
FROM stored_losses
WHERE null_columns <> ''
