SELECT as_of, conflict, party, category_name, total,
       destroyed::BIGINT + damaged + abandoned + captured AS counter_sum,
       total - counter_sum AS difference,
       count(*) AS n_rows
FROM stored_summary
WHERE total IS DISTINCT FROM counter_sum
GROUP BY as_of, conflict, party, category_name, total, counter_sum
