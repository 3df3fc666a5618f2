WITH cited AS (
    SELECT DISTINCT file_path, trim(loss_proof, ' ') AS proof
    FROM snapshot_rows SEMI JOIN {{accepted_files}} USING (file_path)
), counts AS (
    SELECT 'summary' AS table_name, (SELECT count(*) FROM stored_summary) AS n_stored,
           count(*) AS n_offered, count(*) AS n_inserted
    FROM {{load_category_summary}}
    UNION ALL
    SELECT 'proofs', (SELECT count(*) FROM stored_proofs), (SELECT count(*) FROM cited),
           count(DISTINCT proof)
    FROM cited ANTI JOIN stored_proofs USING (proof)
    UNION ALL
    SELECT 'loss_item', (SELECT count(*) FROM stored_losses), count(*), count(*)
    FROM {{stamped_items}}
)
SELECT *, n_offered - n_inserted AS n_ignored FROM counts
