WITH files AS (
    SELECT *, CASE WHEN conflict IS NULL THEN 1 WHEN NOT accepted THEN 2 ELSE 5 END AS fails_at,
           (SELECT min(fragment) FROM name_rules
            WHERE meta_column = 'party' AND contains(string_split(file_path, '/')[-1], fragment))
               AS party_fragment
    FROM {{file_name_metadata}}
    JOIN (SELECT file_path, count(DISTINCT [trim(loss_proof, ' ')]) AS n_proofs,
                 count(DISTINCT [trim(category_name, ' '), trim(type_name, ' '),
                                 trim(type_ttl_count, ' ')]) AS n_types
          FROM snapshot_rows GROUP BY ALL) USING (file_path)
    LEFT JOIN (SELECT file_path, n_summary, n_items FROM {{file_yields}}) USING (file_path)
), turns AS (
    SELECT *, unnest([1, 2, 3, 4]) AS turn,
           unnest(['proofs', 'summary', 'loss_item', 'type_count']) AS table_name,
           unnest([n_proofs, n_summary, n_items, n_types]) AS n_rows
    FROM files
)
SELECT file_path, table_name,
       CASE WHEN turn < fails_at THEN 'loaded' WHEN turn = fails_at THEN 'refused' ELSE 'skipped' END
           AS outcome,
       CASE WHEN turn < fails_at AND turn > 1 THEN as_of END AS as_of,
       CASE WHEN turn < fails_at THEN conflict END AS conflict,
       CASE WHEN turn < fails_at THEN [NULL, party, party, party_fragment][turn] END AS party,
       CASE WHEN turn < fails_at THEN n_rows ELSE 0 END AS n_offered
FROM turns
