-- The items of a relation "lines" that the including query defines. Its column "mark" is what a
-- short number before a blank is replaced by.
WITH marked AS (
    SELECT *, regexp_replace(regexp_replace(trim(loss_item, ' '), '[()]', '', 'g'),
                             '\b(\d{1,4})([[:space:]])', mark || '\2', 'g') AS marked_text
    FROM lines
), pieces AS (
    SELECT *, unnest(string_split(replace(marked_text, 'and', ','), ',')) AS piece FROM marked
)
SELECT file_path, line_no,
       trim(category_name, ' ') AS category_name,
       trim(type_name, ' ') AS type_name,
       try_cast(regexp_extract(piece, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS INT)
           AS loss_id,
       regexp_replace(regexp_replace(marked_text, '(?s)^.*,[[:space:]]*', ''), '''[^'']*''', '', 'g')
           AS loss_type,
       trim(loss_proof, ' ') AS loss_proof
FROM pieces
WHERE loss_id IS NOT NULL
