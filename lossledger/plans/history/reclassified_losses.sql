WITH lone AS (
    SELECT * FROM (SELECT DISTINCT * EXCLUDE (loss_id, loss_type) FROM stored_losses)
    JOIN {{snapshot_calendar}} USING (conflict, party, as_of)
    QUALIFY count(*) OVER (PARTITION BY conflict, party, as_of, proof_id) = 1
)
SELECT b.conflict, b.party, b.as_of, b.proof_id,
       a.category_name AS old_category, a.type_name AS old_type,
       b.category_name AS new_category, b.type_name AS new_type,
       EXISTS (
           SELECT 1 FROM stored_losses AS s
           WHERE s.conflict = b.conflict AND s.party = b.party AND s.as_of = b.as_of
             AND s.category_name IS NOT DISTINCT FROM a.category_name
             AND s.type_name IS NOT DISTINCT FROM a.type_name
       ) AS old_type_remains
FROM lone AS a
JOIN lone AS b
    ON a.conflict = b.conflict AND a.party = b.party
   AND a.proof_id = b.proof_id AND a.next_as_of = b.as_of
WHERE a.category_name IS DISTINCT FROM b.category_name OR a.type_name IS DISTINCT FROM b.type_name
