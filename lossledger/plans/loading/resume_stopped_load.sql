SELECT as_of, conflict, party, source_file,
       ['absent', 'partial', 'complete'][1 + sign(n_summary_before) + sign(n_items_before)] AS found,
       CASE WHEN n_summary_before = 0 THEN n_summary ELSE 0 END AS n_summary_added,
       CASE WHEN n_items_before = 0 THEN n_items ELSE 0 END AS n_items_added,
       n_items_before + n_items_added AS n_items_after
FROM {{delivered_and_stored}}
WHERE source_file IS NOT NULL
