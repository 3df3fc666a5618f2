WITH yields AS (
    SELECT *, concat_ws('_', as_of, conflict, party) AS snapshot_name
    FROM {{file_yields}}
    JOIN (SELECT file_path, count(DISTINCT nullif(trim(loss_proof, ' '), '')) AS n_proofs
          FROM snapshot_rows GROUP BY ALL) USING (file_path)
), written AS (
    SELECT file_path, arrival,
           unnest([snapshot_name, conflict, snapshot_name]) AS stem,
           unnest(['summary', 'proofs', 'loss_item']) AS table_name,
           unnest([n_summary, n_proofs, n_items]) AS n_written
    FROM yields
)
SELECT stem || '_' || table_name AS folder, table_name, file_path AS source_file, n_written AS n_rows
FROM written
QUALIFY row_number() OVER (PARTITION BY folder ORDER BY arrival DESC, file_path DESC) = 1
    AND n_written > 0
