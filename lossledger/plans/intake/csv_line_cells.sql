-- Every non-blank inbox line cut into cells, one cell per step.
WITH RECURSIVE filled AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header
    FROM inbox_lines
    WHERE trim(line_text, ' ') <> ''
), cutting AS (
    SELECT file_path, line_no, []::VARCHAR[] AS cells, false AS unclosed,
           CASE WHEN is_header AND starts_with(line_text, chr(65279)) THEN line_text[2:]
                ELSE line_text END AS rest
    FROM filled
    UNION ALL
    SELECT file_path, line_no,
           list_append(cells, CASE WHEN quoted THEN replace(body, '\"', '"') ELSE body END),
           quoted AND length(rest) = length(body) + 1,
           CASE WHEN length(rest) > taken THEN rest[taken + 2:] END
    FROM (
        SELECT *, starts_with(rest, '"') AS quoted,
               CASE WHEN quoted THEN regexp_extract(rest, '^"((?:\\"|[^"])*)', 1)
                    ELSE split_part(rest, ',', 1) END AS body,
               length(body) + 2 * quoted::INT AS taken
        FROM cutting
        WHERE rest IS NOT NULL
    )
)
SELECT file_path, line_no, line_text, is_header, cells, unclosed
FROM cutting JOIN filled USING (file_path, line_no)
WHERE rest IS NULL
