WITH cut AS (
    SELECT *, string_split(loss_item, '''') AS parts
    FROM snapshot_rows JOIN {{accepted_files}} USING (file_path)
), mentions AS (
    SELECT conflict, party, as_of, trim(type_name, ' ') AS type_name,
           unnest([trim(parts[place], ' ') FOR place IN range(2, len(parts), 2)]) AS quoted_name
    FROM cut
)
SELECT conflict, party, type_name, quoted_name,
       count(*) AS n_mentions, min(as_of) AS first_as_of, max(as_of) AS last_as_of
FROM mentions
WHERE quoted_name <> ''
GROUP BY ALL
