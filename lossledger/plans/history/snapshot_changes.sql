WITH seen AS (
    SELECT * FROM {{record_sightings}} JOIN {{snapshot_calendar}} USING (conflict, party, as_of)
)
SELECT coalesce(a.conflict, b.conflict) AS conflict,
       coalesce(a.party, b.party) AS party,
       coalesce(a.category_name, b.category_name) AS category_name,
       coalesce(a.type_name, b.type_name) AS type_name,
       coalesce(a.loss_id, b.loss_id) AS loss_id,
       coalesce(a.next_as_of, b.as_of) AS as_of,
       coalesce(a.as_of, b.previous_as_of) AS previous_as_of,
       CASE WHEN a.as_of IS NULL THEN 'added' WHEN b.as_of IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       a.loss_type AS old_loss_type, b.loss_type AS new_loss_type,
       a.proof_id AS old_proof_id, b.proof_id AS new_proof_id
FROM (SELECT * FROM seen WHERE next_as_of IS NOT NULL) AS a
FULL JOIN (SELECT * FROM seen WHERE previous_as_of IS NOT NULL) AS b
    ON a.record_no = b.record_no AND a.next_as_of = b.as_of
WHERE a.loss_type IS DISTINCT FROM b.loss_type OR a.proof_id IS DISTINCT FROM b.proof_id
