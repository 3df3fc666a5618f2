WITH counted AS (
    SELECT 'summary' AS table_name, *, count(*) AS copies FROM stored_summary GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'loss_item' AS table_name, *, count(*) AS copies FROM stored_losses GROUP BY ALL
)
SELECT table_name, as_of, conflict, party,
       sum(copies)::BIGINT AS n_before, count(*) AS n_after, min(copies) > 1 AS all_repeated
FROM counted
GROUP BY ALL
