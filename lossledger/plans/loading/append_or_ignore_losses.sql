WITH offered AS (
    SELECT items.*, arrived_at
    FROM {{linked_items}} AS items JOIN snapshot_rows USING (file_path, line_no)
    WHERE items.type_name IS NOT NULL
)
SELECT as_of, conflict, party, category_name, type_name, loss_id, loss_type, proof_id
FROM offered ANTI JOIN stored_losses USING (as_of, conflict, party, category_name, type_name, loss_id)
QUALIFY category_name IS NULL OR 1 = row_number() OVER (
    PARTITION BY as_of, conflict, party, category_name, type_name, loss_id
    ORDER BY arrived_at, file_path, line_no)
