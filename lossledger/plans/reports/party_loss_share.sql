WITH totals AS (
    SELECT conflict, category_name, party, as_of, max(total) AS total
    FROM (SELECT * FROM stored_summary QUALIFY as_of = max(as_of) OVER (PARTITION BY conflict, party))
    WHERE category_name IS NOT NULL AND total IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(total) OVER (PARTITION BY conflict, category_name) - total)::BIGINT AS others_total,
       total / nullif(total + others_total, 0) AS share,
       total / nullif(others_total, 0) AS loss_ratio
FROM totals
