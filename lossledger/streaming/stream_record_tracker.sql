SELECT conflict, party, category_name, type_name, loss_id,
       min(as_of) AS first_as_of,
       max(as_of) AS last_as_of,
       first(loss_type ORDER BY as_of, loss_type) AS first_loss_type,
       first(loss_type ORDER BY as_of DESC, loss_type) AS last_loss_type,
       count(*) AS n_sightings,
       count(DISTINCT loss_type) > 1 AS revised
FROM {{stamped_items}}
GROUP BY ALL
