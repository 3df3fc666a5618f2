SELECT conflict, party,
       row_number() OVER (PARTITION BY conflict, party ORDER BY count(*) DESC, type_name)::INT AS place,
       type_name,
       count(*) AS n_records,
       count(*) / sum(count(*)) OVER (PARTITION BY conflict, party) AS share
FROM {{current_losses}}
WHERE type_name IS NOT NULL
GROUP BY conflict, party, type_name
QUALIFY place <= 10
