WITH lines AS (SELECT *, '\1,' AS mark FROM {{read_snapshot_csv}})
SELECT as_of, conflict, party, category_name, type_name, loss_id, loss_type, loss_proof AS proof
FROM {{items_of_lines}} JOIN {{resolved_file_names}} USING (file_path)
WHERE problem IS NULL
