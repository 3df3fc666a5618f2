SELECT file_path, line_no,
       CASE WHEN unclosed THEN 'open_quote'
            WHEN len(cells) < len(header) THEN 'too_few'
            ELSE 'too_many' END AS reason,
       len(cells) AS n_cells, len(header) AS n_header_cells, line_text
FROM {{csv_line_cells}} JOIN {{csv_headers}} USING (file_path)
WHERE usable AND NOT is_header AND (unclosed OR len(cells) <> len(header))
