SELECT as_of, conflict, party, source_file,
       n_summary_before, coalesce(n_summary, n_summary_before) AS n_summary_after,
       n_items_before, coalesce(n_items, n_items_before) AS n_items_after
FROM {{delivered_and_stored}}
