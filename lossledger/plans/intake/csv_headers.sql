-- Each inbox file's lower-cased header names, and what is wrong with them.
WITH files AS (
    SELECT file_path,
           count(*) FILTER (NOT is_header) AS n_data_lines,
           [translate(cell, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR cell IN coalesce(any_value(cells) FILTER (is_header), [])] AS header,
           ['category_counter', 'category_name', 'category_summary', 'type_name',
            'type_ttl_count', 'loss_item', 'loss_proof'] AS required
    FROM (SELECT DISTINCT file_path FROM inbox_lines) LEFT JOIN {{csv_line_cells}} USING (file_path)
    GROUP BY file_path
)
SELECT file_path, n_data_lines, header,
       [wanted FOR wanted IN required IF NOT list_contains(header, wanted)] AS missing,
       [wanted FOR wanted IN required IF len([1 FOR cell IN header IF cell = wanted]) > 1] AS doubled,
       len(missing) + len(doubled) = 0 AS usable
FROM files
