WITH dated AS (SELECT * FROM stored_losses JOIN {{real_dates}} USING (as_of)), month_ends AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(on_day)), max(on_day), INTERVAL 1 MONTH))) AS month_end
    FROM dated
), standing AS (
    SELECT month_end, conflict, party, max(on_day) AS on_day
    FROM month_ends JOIN (SELECT DISTINCT conflict, party, on_day FROM dated) ON on_day <= month_end
    GROUP BY ALL
)
SELECT month_end, conflict, party, category_name, on_day AS snapshot_date,
       (month_end - on_day)::INT AS age_days, count(DISTINCT (type_name, loss_id)) AS n_records
FROM standing JOIN dated USING (conflict, party, on_day)
GROUP BY ALL
