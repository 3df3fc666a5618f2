WITH counted AS (
    SELECT loss_type, count(*) AS n_rows, regexp_extract_all(loss_type, '[A-Za-z]+') AS words
    FROM stored_losses
    GROUP BY loss_type
)
SELECT loss_type,
       nullif(array_to_string([
           fate FOR fate IN ['destroyed', 'damaged', 'abandoned', 'captured']
           IF list_min([levenshtein(lower(word), fate) FOR word IN words]) <= 1], ','), '') AS fates,
       n_rows
FROM counted
