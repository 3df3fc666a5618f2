WITH typed AS (
    SELECT *, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$' AS shape,
           try_cast(regexp_extract(category_counter, shape, 1) AS INT) AS counter,
           try_cast(regexp_extract(type_ttl_count, shape, 1) AS INT) AS stated
    FROM snapshot_rows
)
SELECT file_path, line_no,
       counter AS category_counter,
       trim(category_name, ' ') AS category_name,
       trim(category_summary, ' ') AS category_summary,
       trim(type_name, ' ') AS type_name,
       stated AS type_ttl_count,
       trim(loss_item, ' ') AS loss_item,
       trim(loss_proof, ' ') AS loss_proof,
       (typed.category_counter IS NOT NULL AND counter IS NULL)::INT
           + (typed.type_ttl_count IS NOT NULL AND stated IS NULL)::INT AS failed_values
FROM typed
