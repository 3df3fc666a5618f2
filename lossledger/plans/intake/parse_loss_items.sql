WITH lines AS (SELECT *, '\1,' AS mark FROM snapshot_rows)
SELECT * FROM {{items_of_lines}}
