WITH seen AS {{daily_observations}}, every_day AS (
    SELECT series_no,
           unnest(generate_series(min(on_day), max(on_day), INTERVAL 1 DAY))::DATE AS calendar_day
    FROM seen
    GROUP BY series_no
), carried AS (
    SELECT conflict, party, category_name, calendar_day, total, on_day = calendar_day AS observed,
           total::BIGINT - lag(total) OVER (PARTITION BY seen.series_no ORDER BY calendar_day)
               AS new_losses
    FROM every_day ASOF JOIN seen ON seen.series_no = every_day.series_no AND on_day <= calendar_day
)
SELECT *, avg(new_losses) OVER (
    PARTITION BY conflict, party, category_name ORDER BY calendar_day ROWS 6 PRECEDING) AS mean_7d
FROM carried
