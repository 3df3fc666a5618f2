-- The waiting files whose name resolves, with their arrival and size.
SELECT file_path, as_of, conflict, party, max(arrived_at) AS arrival, count(*) AS n_rows
FROM snapshot_rows JOIN {{resolved_file_names}} USING (file_path)
WHERE problem IS NULL
GROUP BY ALL
