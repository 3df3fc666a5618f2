SELECT as_of, conflict, party, category_name, count(*) AS n_rows,
       count(DISTINCT (destroyed, damaged, abandoned, captured, total)) AS n_variants
FROM stored_summary
WHERE category_name IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
