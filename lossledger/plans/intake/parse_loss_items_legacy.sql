WITH legacy AS (
    WITH lines AS (SELECT *, '1,' AS mark FROM snapshot_rows)
    SELECT * FROM {{items_of_lines}}
), wrong AS (
    SELECT file_path, line_no, list_sort(list(loss_id)) AS ids FROM legacy GROUP BY ALL
), sound AS (
    SELECT file_path, line_no, list_sort(list(loss_id)) AS ids FROM {{parse_loss_items}} GROUP BY ALL
)
SELECT file_path, line_no, loss_id, loss_type, wrong.ids IS DISTINCT FROM sound.ids AS corrupted
FROM legacy JOIN wrong USING (file_path, line_no) LEFT JOIN sound USING (file_path, line_no)
