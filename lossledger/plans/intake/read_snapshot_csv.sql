SELECT file_path, line_no,
       nullif(cells[list_position(header, 'category_counter')], '') AS category_counter,
       nullif(cells[list_position(header, 'category_name')], '') AS category_name,
       nullif(cells[list_position(header, 'category_summary')], '') AS category_summary,
       nullif(cells[list_position(header, 'type_name')], '') AS type_name,
       nullif(cells[list_position(header, 'type_ttl_count')], '') AS type_ttl_count,
       nullif(cells[list_position(header, 'loss_item')], '') AS loss_item,
       nullif(cells[list_position(header, 'loss_proof')], '') AS loss_proof
FROM {{csv_line_cells}} JOIN {{csv_headers}} USING (file_path)
WHERE usable AND NOT is_header
