WITH cells AS {{cell_values}}, commonest AS (
    SELECT column_name, trimmed AS top_value, count(*) AS n
    FROM cells
    WHERE raw IS NOT NULL
    GROUP BY column_name, trimmed
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, trimmed) = 1
), every_column AS (
    SELECT unnest(['category_counter', 'category_name', 'category_summary', 'type_name',
                   'type_ttl_count', 'loss_item', 'loss_proof']) AS column_name
)
SELECT column_name,
       count(file_path) - count(raw) AS n_null,
       count(*) FILTER (raw <> trimmed) AS n_padded,
       count(*) FILTER (trimmed = '') AS n_blank,
       count(DISTINCT trimmed) AS n_distinct,
       max(length(raw))::INT AS max_length,
       any_value(top_value) AS top_value,
       coalesce(any_value(n), 0) AS n_top
FROM every_column LEFT JOIN cells USING (column_name) LEFT JOIN commonest USING (column_name)
GROUP BY column_name
