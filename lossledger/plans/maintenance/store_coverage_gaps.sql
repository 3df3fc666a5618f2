WITH present AS (
    SELECT conflict, party, on_day,
           CASE WHEN count(*) = 2 THEN 'complete' ELSE min(kind) END AS kind
    FROM (SELECT conflict, party, as_of, 'summary_only' AS kind FROM stored_summary
          UNION SELECT conflict, party, as_of, 'items_only' FROM stored_losses)
    JOIN {{real_dates}} USING (as_of)
    GROUP BY conflict, party, on_day
), every_day AS (
    SELECT conflict, party,
           unnest(generate_series(min(on_day), max(on_day), INTERVAL 1 DAY))::DATE AS on_day
    FROM present
    GROUP BY conflict, party
), runs AS (
    SELECT conflict, party, on_day, coalesce(kind, 'absent') AS gap_kind,
           on_day - row_number() OVER (PARTITION BY conflict, party, kind ORDER BY on_day)::INT AS run
    FROM every_day LEFT JOIN present USING (conflict, party, on_day)
)
SELECT conflict, party, min(on_day) AS first_day, max(on_day) AS last_day, gap_kind, count(*) AS n_days
FROM runs
WHERE gap_kind <> 'complete'
GROUP BY conflict, party, gap_kind, run
