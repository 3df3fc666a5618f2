WITH cells AS (
    SELECT *, nullif(trimmed, '') AS cell, regexp_full_match(cell, '[+-]?\d+') AS whole
    FROM {{cell_values}}
), inferred AS (
    SELECT file_path, column_name, count(cell) AS n_values,
           CASE WHEN count(cell) = 0 THEN 'empty'
                WHEN bool_and(whole) AND count(try_cast(cell AS INT)) = count(cell) THEN 'int'
                WHEN bool_and(whole) AND count(try_cast(cell AS BIGINT)) = count(cell) THEN 'bigint'
                WHEN bool_and(regexp_full_match(cell, '[+-]?\d+(\.\d*)?')) THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM cells
    GROUP BY file_path, column_name
), usual AS (
    SELECT column_name, inferred_type AS usual_type
    FROM inferred
    GROUP BY column_name, inferred_type
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, inferred_type) = 1
)
SELECT *, inferred_type <> usual_type AS drifts FROM inferred JOIN usual USING (column_name)
