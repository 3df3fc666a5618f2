WITH matches AS (
    SELECT meta_column, fragment, count(*) OVER (PARTITION BY file_path, meta_column) AS n_matching
    FROM (SELECT DISTINCT file_path FROM snapshot_rows)
    JOIN name_rules ON contains(string_split(file_path, '/')[-1], fragment)
)
SELECT meta_column, fragment, meta_value,
       count(n_matching) AS n_files, count(*) FILTER (n_matching > 1) AS n_ambiguous
FROM name_rules LEFT JOIN matches USING (meta_column, fragment)
GROUP BY ALL
