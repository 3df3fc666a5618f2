WITH found AS (SELECT file_path, line_no, count(*) AS n FROM {{parse_loss_items}} GROUP BY ALL)
SELECT file_path, category_name,
       max(total) AS stated_total,
       coalesce(sum(n), 0)::BIGINT AS n_items,
       count(*) - count(n) AS n_dropped_lines,
       n_items - stated_total AS difference
FROM {{heading_counters}} LEFT JOIN found USING (file_path, line_no)
GROUP BY file_path, category_name
