WITH contents AS (
    SELECT file_path, min(arrived_at) AS arrival, count(*) AS n_rows,
           list_sort(list([category_counter, category_name, category_summary, type_name,
                           type_ttl_count, loss_item, loss_proof])) AS content
    FROM snapshot_rows
    GROUP BY file_path
)
SELECT file_path,
       first_value(file_path) OVER (PARTITION BY content ORDER BY arrival, file_path) AS original_path,
       n_rows,
       string_split(file_path, '/')[-1] = string_split(original_path, '/')[-1] AS same_name
FROM contents
QUALIFY file_path <> original_path
