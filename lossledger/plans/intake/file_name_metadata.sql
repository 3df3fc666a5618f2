SELECT *, problem IS NULL AS accepted
FROM {{resolved_file_names}}
WHERE file_path IN (SELECT file_path FROM snapshot_rows)
