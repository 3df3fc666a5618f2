WITH dated AS (
    SELECT *, max(on_day) OVER (PARTITION BY conflict, party) AS final_day
    FROM stored_losses JOIN {{real_dates}} USING (as_of)
), records AS (
    SELECT conflict, party, category_name, date_trunc('week', min(on_day))::DATE AS week_start,
           bool_or(on_day = final_day) AS listed
    FROM dated
    GROUP BY conflict, party, category_name, type_name, loss_id
)
SELECT conflict, party, category_name, week_start,
       count(*) AS n_new,
       count(*) FILTER (listed) AS n_still_listed,
       sum(count(*)) OVER (PARTITION BY conflict, party, category_name ORDER BY week_start)::BIGINT
           AS n_so_far
FROM records
GROUP BY conflict, party, category_name, week_start
