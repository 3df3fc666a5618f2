-- One row per cell of snapshot_rows, raw and trimmed.
SELECT *, trim(raw, ' ') AS trimmed
FROM (
    SELECT file_path,
           unnest(['category_counter', 'category_name', 'category_summary', 'type_name',
                   'type_ttl_count', 'loss_item', 'loss_proof']) AS column_name,
           unnest([category_counter, category_name, category_summary, type_name,
                   type_ttl_count, loss_item, loss_proof]) AS raw
    FROM snapshot_rows
)
