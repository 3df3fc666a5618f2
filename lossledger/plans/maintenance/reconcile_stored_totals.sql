WITH headings AS (
    SELECT as_of, conflict, party, category_name, max(total) AS stated_total
    FROM stored_summary GROUP BY ALL
), records AS (
    SELECT as_of, conflict, party, category_name, count(DISTINCT (type_name, loss_id)) AS n
    FROM stored_losses GROUP BY ALL
)
SELECT coalesce(h.as_of, r.as_of) AS as_of, coalesce(h.conflict, r.conflict) AS conflict,
       coalesce(h.party, r.party) AS party,
       coalesce(h.category_name, r.category_name) AS category_name,
       stated_total, coalesce(n, 0) AS n_records,
       CASE WHEN h.as_of IS NULL THEN 'no_heading' WHEN n IS NULL THEN 'no_items'
            WHEN stated_total IS NULL THEN 'unstated' WHEN n = stated_total THEN 'match'
            WHEN n < stated_total THEN 'fewer' ELSE 'more' END AS verdict
FROM headings h FULL JOIN records r
  ON h.as_of = r.as_of AND h.conflict = r.conflict AND h.party = r.party
 AND h.category_name IS NOT DISTINCT FROM r.category_name
