SELECT as_of, conflict, party, category_name, destroyed, damaged, abandoned, captured, total
FROM {{parse_category_headings}} JOIN {{accepted_files}} USING (file_path)
