WITH held AS {{current_losses}}, newest AS (
    SELECT * FROM {{accepted_files}}
    QUALIFY row_number() OVER (
        PARTITION BY conflict, party ORDER BY as_of DESC, arrival DESC, file_path DESC) = 1
), merged_files AS (
    SELECT * FROM newest
    ANTI JOIN held
        ON held.conflict = newest.conflict AND held.party = newest.party AND held.as_of > newest.as_of
), offered AS (
    SELECT * FROM {{stamped_items}} SEMI JOIN merged_files USING (file_path)
    QUALIFY row_number() OVER (
        PARTITION BY conflict, party, category_name, type_name, loss_id
        ORDER BY loss_type, loss_proof NULLS LAST) = 1
)
SELECT coalesce(s.conflict, t.conflict) AS conflict,
       coalesce(s.party, t.party) AS party,
       coalesce(s.category_name, t.category_name) AS category_name,
       coalesce(s.type_name, t.type_name) AS type_name,
       coalesce(s.loss_id, t.loss_id) AS loss_id,
       coalesce(s.loss_type, t.loss_type) AS loss_type,
       CASE WHEN s.loss_id IS NULL THEN t.proof ELSE s.loss_proof END AS proof,
       CASE WHEN t.loss_id IS NULL THEN 'inserted'
            WHEN s.loss_id IS NULL THEN CASE WHEN f.file_path IS NULL THEN 'kept' ELSE 'deleted' END
            WHEN s.loss_type <> t.loss_type OR s.loss_proof IS DISTINCT FROM t.proof THEN 'updated'
            ELSE 'kept' END AS outcome
FROM offered AS s
FULL JOIN held AS t
    ON s.conflict = t.conflict AND s.party = t.party AND s.loss_id = t.loss_id
   AND s.category_name IS NOT DISTINCT FROM t.category_name
   AND s.type_name IS NOT DISTINCT FROM t.type_name
LEFT JOIN merged_files AS f ON f.conflict = t.conflict AND f.party = t.party
