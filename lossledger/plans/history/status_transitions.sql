SELECT category_name, old_loss_type AS from_type, new_loss_type AS to_type,
       count(*) AS n_transitions,
       count(DISTINCT (conflict, party, type_name, loss_id)) AS n_records,
       count(*) / sum(count(*)) OVER (PARTITION BY category_name, old_loss_type) AS share
FROM {{snapshot_changes}}
WHERE old_loss_type <> new_loss_type
GROUP BY category_name, old_loss_type, new_loss_type
