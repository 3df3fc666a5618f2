WITH seen AS {{daily_observations}}, changes AS (
    SELECT b.*, b.total::BIGINT - a.total AS daily_change,
           median(daily_change) OVER (PARTITION BY b.series_no) AS median_change
    FROM seen AS a JOIN seen AS b ON a.series_no = b.series_no AND a.on_day + 1 = b.on_day
)
SELECT conflict, party, category_name, on_day AS calendar_day, daily_change, median_change,
       median(abs(daily_change - median_change)) OVER (PARTITION BY series_no) AS spread,
       CASE WHEN daily_change > median_change THEN 'jump' ELSE 'drop' END AS direction
FROM changes
QUALIFY count(*) OVER (PARTITION BY series_no) >= 7
    AND abs(daily_change - median_change) > 4 * greatest(spread, 1)
