SELECT file_path, n_data_lines,
       coalesce(array_to_string(missing, ','), '') AS missing_columns,
       coalesce(array_to_string(doubled, ','), '') AS doubled_columns,
       usable
FROM {{csv_headers}}
