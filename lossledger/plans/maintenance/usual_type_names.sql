WITH RECURSIVE counted AS (
    SELECT category_name, type_name, count(*) AS n_rows
    FROM stored_losses
    WHERE category_name IS NOT NULL AND type_name IS NOT NULL
    GROUP BY ALL
), alike AS (
    SELECT category_name, unnest([name_a, name_b]) AS kin, unnest([name_b, name_a]) AS further
    FROM {{type_name_variants}}
), family AS (
    SELECT category_name, type_name, type_name AS kin FROM counted
    UNION
    SELECT category_name, type_name, further FROM family JOIN alike USING (category_name, kin)
)
SELECT category_name, type_name, first(kin ORDER BY n_kin DESC, kin) AS usual_name,
       n_rows, sum(n_kin)::BIGINT AS n_family_rows
FROM family
JOIN counted USING (category_name, type_name)
JOIN counted AS kinsmen (category_name, kin, n_kin) USING (category_name, kin)
GROUP BY ALL
