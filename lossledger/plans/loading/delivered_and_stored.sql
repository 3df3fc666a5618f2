-- Per snapshot: what its latest file gives, and what the store holds.
WITH latest AS (
    SELECT * FROM {{file_yields}}
    QUALIFY row_number() OVER (
        PARTITION BY as_of, conflict, party ORDER BY arrival DESC, file_path DESC) = 1
)
SELECT as_of, conflict, party, file_path AS source_file, n_summary, n_items,
       coalesce(n_headings, 0) AS n_summary_before, coalesce(n_losses, 0) AS n_items_before
FROM latest
FULL JOIN (SELECT as_of, conflict, party, count(*) AS n_headings FROM stored_summary GROUP BY ALL)
    USING (as_of, conflict, party)
FULL JOIN (SELECT as_of, conflict, party, count(*) AS n_losses FROM stored_losses GROUP BY ALL)
    USING (as_of, conflict, party)
