SELECT as_of, conflict, party, category_name, type_name, loss_id, count(*) AS n_rows,
       CASE WHEN category_name IS NULL OR type_name IS NULL THEN 'null_key' ELSE 'duplicate' END
           AS problem
FROM stored_losses
GROUP BY as_of, conflict, party, category_name, type_name, loss_id
HAVING count(*) > 1 OR problem = 'null_key'
