-- The items of the accepted waiting files, with their snapshot and the line they came from.
SELECT as_of, conflict, party, items.*
FROM {{parse_loss_items}} AS items JOIN {{accepted_files}} USING (file_path)
