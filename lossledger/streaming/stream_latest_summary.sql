SELECT conflict, party, category_name, as_of, destroyed, damaged, abandoned, captured, total
FROM {{heading_counters}} JOIN {{accepted_files}} USING (file_path)
QUALIFY row_number() OVER (
    PARTITION BY conflict, party, category_name
    ORDER BY as_of DESC, arrived_at DESC, file_path DESC, line_no DESC) = 1
