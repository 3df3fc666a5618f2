-- Compares all pairs. DuckDB's levenshtein counts bytes, so the single edit is spelled out.
WITH spelled AS (
    SELECT DISTINCT category_name, type_name,
           regexp_replace(type_name, '\D', '', 'g') AS digits,
           regexp_replace(
               translate(type_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[ \x{A0}''"-]', '', 'g') AS plain
    FROM stored_losses
)
SELECT category_name, a.type_name AS name_a, b.type_name AS name_b, (a.plain <> b.plain)::INT AS distance
FROM spelled AS a JOIN spelled AS b USING (category_name, digits)
WHERE a.type_name < b.type_name AND list_bool_or([
    left(a.plain, n) = left(b.plain, n) AND (
        a.plain[n + 2:] = b.plain[n + 2:]
        OR a.plain[n + 2:] = b.plain[n + 1:]
        OR a.plain[n + 1:] = b.plain[n + 2:])
    FOR n IN range(length(a.plain) + 1)])
