WITH lowered AS (
    SELECT *, translate(loss_type, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS fate
    FROM {{current_losses}}
)
SELECT conflict, party, category_name, type_name,
       count(*) AS n_records,
       count(*) FILTER (contains(fate, 'destroyed')) AS n_destroyed,
       count(*) FILTER (contains(fate, 'damaged')) AS n_damaged,
       count(*) FILTER (contains(fate, 'abandoned')) AS n_abandoned,
       count(*) FILTER (contains(fate, 'captured')) AS n_captured,
       count(*) FILTER (NOT regexp_matches(fate, 'destroyed|damaged|abandoned|captured')) AS n_other
FROM lowered
GROUP BY ALL
