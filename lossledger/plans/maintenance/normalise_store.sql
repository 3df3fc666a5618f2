SELECT category_name, type_name,
       row_number() OVER (ORDER BY category_name NULLS FIRST, type_name NULLS FIRST) AS type_id,
       count(*) AS n_facts,
       count(DISTINCT (conflict, party)) AS n_lists,
       count(DISTINCT loss_type) AS n_loss_types
FROM stored_losses
GROUP BY category_name, type_name
