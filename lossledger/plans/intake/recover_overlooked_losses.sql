-- Cuts each description into pieces and keeps those before the first that is no number or range.
WITH suspects AS (
    SELECT *, '\1,' AS mark,
           string_split_regex(
               regexp_replace(
                   regexp_replace(loss_item, '''[^'']*''|[()]', '', 'g'),
                   '[[:space:]](destroyed|damaged|abandoned|captured)', ',\1', 'g'),
               ',|&|and') AS parts
    FROM snapshot_rows WHERE regexp_matches(loss_item, '[&-]')
), pieces AS (
    SELECT file_path, line_no, generate_subscripts(parts, 1) AS place,
           regexp_replace(unnest(parts), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS piece
    FROM suspects
), spans AS (
    SELECT file_path, line_no,
           try_cast(regexp_extract(piece, '^\d+') AS INT) AS low,
           try_cast(regexp_extract(piece, '\d+$') AS INT) AS high,
           CASE WHEN low IS NULL OR high IS NULL THEN 'overflow'
                WHEN low > high THEN 'descending'
                WHEN high - low >= 1000 THEN 'too_wide' END AS problem
    FROM pieces
    WHERE piece <> ''
    QUALIFY bool_and(regexp_full_match(piece, '\d+([[:space:]]*-[[:space:]]*\d+)?'))
        OVER (PARTITION BY file_path, line_no ORDER BY place)
), named AS (
    SELECT file_path, line_no,
           unnest(CASE WHEN problem IS NULL THEN generate_series(low, high) ELSE [NULL] END)::INT
               AS loss_id,
           problem
    FROM spans
    EXCEPT
    (WITH lines AS (FROM suspects) SELECT file_path, line_no, loss_id, NULL FROM {{items_of_lines}})
), marked AS (
    SELECT *, regexp_replace(regexp_replace(trim(loss_item, ' '), '[()]', '', 'g'),
                             '\b(\d{1,4})([[:space:]])', '\1,\2', 'g') AS marked_text
    FROM suspects
)
SELECT file_path, line_no, trim(category_name, ' ') AS category_name,
       trim(type_name, ' ') AS type_name, loss_id,
       regexp_replace(regexp_replace(marked_text, '(?s)^.*,[[:space:]]*', ''), '''[^'']*''', '', 'g')
           AS loss_type,
       trim(loss_proof, ' ') AS loss_proof, problem
FROM named JOIN marked USING (file_path, line_no)
