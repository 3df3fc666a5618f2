-- Every snapshot row with its trimmed heading and the five counters that it states.
SELECT file_path, line_no, arrived_at,
       trim(category_counter, ' ') AS counter,
       trim(category_name, ' ') AS category_name,
       trim(category_summary, ' ') AS sentence,
       coalesce(try_cast(regexp_extract(sentence, 'destroyed:[[:space:]]*(\d+)', 1) AS INT), 0) AS destroyed,
       coalesce(try_cast(regexp_extract(sentence, 'damaged:[[:space:]]*(\d+)', 1) AS INT), 0) AS damaged,
       coalesce(try_cast(regexp_extract(sentence, 'abandoned:[[:space:]]*(\d+)', 1) AS INT), 0) AS abandoned,
       coalesce(try_cast(regexp_extract(sentence, 'captured:[[:space:]]*(\d+)', 1) AS INT), 0) AS captured,
       try_cast(regexp_extract(sentence, '(\d+),', 1) AS INT) AS total
FROM snapshot_rows
