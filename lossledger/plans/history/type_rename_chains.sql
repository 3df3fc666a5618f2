WITH RECURSIVE listed AS (
    SELECT conflict, party, category_name, type_name, as_of, previous_as_of, next_as_of,
           list_distinct(list(proof_id)) AS ids,
           dense_rank() OVER (ORDER BY conflict, party, category_name) AS category_no,
           list(as_of) OVER (PARTITION BY conflict, party, category_name, type_name) AS dates
    FROM stored_losses JOIN {{snapshot_calendar}} USING (conflict, party, as_of)
    WHERE type_name IS NOT NULL
    GROUP BY conflict, party, category_name, type_name, as_of, previous_as_of, next_as_of
), renamings AS (
    SELECT a.category_no, a.conflict, a.party, a.category_name, b.as_of,
           a.type_name AS old_name, b.type_name AS new_name
    FROM listed AS a JOIN listed AS b ON a.category_no = b.category_no AND a.next_as_of = b.as_of
    WHERE NOT list_contains(a.dates, a.next_as_of) AND NOT list_contains(b.dates, b.previous_as_of)
      AND 2 * len(list_intersect(a.ids, b.ids)) > len(a.ids)
    QUALIFY row_number() OVER (
        PARTITION BY a.category_no, a.as_of, a.type_name
        ORDER BY len(list_intersect(a.ids, b.ids)) DESC, b.type_name) = 1
), walk AS (
    SELECT *, as_of AS reached, new_name AS final_name, 1::BIGINT AS n_renamings FROM renamings
    UNION ALL
    SELECT walk.category_no, walk.conflict, walk.party, walk.category_name, walk.as_of,
           walk.old_name, walk.new_name, min(r.as_of), arg_min(r.new_name, r.as_of), n_renamings + 1
    FROM walk
    JOIN renamings AS r
        ON r.category_no = walk.category_no AND r.old_name = final_name AND r.as_of > reached
    GROUP BY ALL
)
SELECT * EXCLUDE (category_no, reached) FROM walk
QUALIFY n_renamings = max(n_renamings) OVER (PARTITION BY category_no, as_of, old_name)
