WITH found AS (SELECT file_path, line_no, loss_id FROM {{parse_loss_items}})
SELECT file_path, category_name, type_name,
       max(type_ttl_count) AS stated_count,
       count(loss_id) AS n_items,
       count(DISTINCT loss_id) AS n_ids,
       CASE WHEN stated_count IS NULL THEN 'unstated'
            WHEN n_ids = stated_count THEN 'match'
            WHEN n_ids < stated_count THEN 'fewer'
            ELSE 'more' END AS verdict
FROM {{conform_snapshot_rows}} LEFT JOIN found USING (file_path, line_no)
GROUP BY file_path, category_name, type_name
