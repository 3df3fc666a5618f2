-- The metadata and problem of every file name, waiting or in the inbox.
WITH files AS (
    SELECT file_path, string_split(file_path, '/')[-1] AS base
    FROM (SELECT file_path FROM snapshot_rows UNION SELECT file_path FROM inbox_lines)
), matched AS (
    SELECT file_path,
           nullif(regexp_extract(base, '\d{4}-\d{2}-\d{2}'), '') AS as_of,
           count(*) FILTER (meta_column = 'conflict') AS n_conflicts,
           count(*) FILTER (meta_column = 'party') AS n_parties,
           min(meta_value) FILTER (meta_column = 'conflict') AS a_conflict,
           min(meta_value) FILTER (meta_column = 'party') AS a_party
    FROM files LEFT JOIN name_rules ON contains(base, fragment)
    GROUP BY file_path, base
)
SELECT file_path, as_of,
       CASE WHEN n_conflicts = 1 THEN a_conflict END AS conflict,
       CASE WHEN n_parties = 1 THEN a_party END AS party,
       CASE WHEN as_of IS NULL THEN 'no_date'
            WHEN n_conflicts = 0 THEN 'no_conflict'
            WHEN n_conflicts > 1 THEN 'ambiguous_conflict'
            WHEN n_parties = 0 THEN 'no_party'
            WHEN n_parties > 1 THEN 'ambiguous_party' END AS problem
FROM matched
