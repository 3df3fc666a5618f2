SELECT as_of, party, as_of AS reported_on, party AS lost_by, snapshot_rows.*
FROM snapshot_rows JOIN {{resolved_file_names}} USING (file_path)
WHERE as_of IS NOT NULL AND party IS NOT NULL
