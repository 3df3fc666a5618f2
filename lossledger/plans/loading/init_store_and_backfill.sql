WITH headings AS (
    SELECT as_of, conflict, party, count(*) AS n_summary_rows, sum(total)::BIGINT AS stated_total
    FROM {{load_category_summary}}
    GROUP BY ALL
)
SELECT as_of, conflict, party, n_summary_rows, stated_total,
       count(loss_id) AS n_items,
       count(DISTINCT loss_proof) AS n_proofs,
       count(loss_id) - count(loss_proof) AS n_unlinked
FROM headings LEFT JOIN {{stamped_items}} USING (as_of, conflict, party)
GROUP BY ALL
