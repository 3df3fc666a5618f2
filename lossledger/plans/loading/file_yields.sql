-- Each accepted file with the numbers of summary rows and items that it gives.
SELECT files.*, n_summary, coalesce(n_found, 0) AS n_items
FROM {{accepted_files}} AS files
JOIN (SELECT file_path, count(*) AS n_summary FROM {{parse_category_headings}} GROUP BY ALL)
    USING (file_path)
LEFT JOIN (SELECT file_path, count(*) AS n_found FROM {{parse_loss_items}} GROUP BY ALL)
    USING (file_path)
