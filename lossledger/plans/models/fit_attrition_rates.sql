WITH points AS (
    SELECT *, on_day - max(on_day) OVER (PARTITION BY series_no) AS x FROM {{daily_observations}}
)
SELECT conflict, party, category_name, count(*) AS n_points, max(on_day) AS last_day,
       round(regr_slope(total, x), 9) AS losses_per_day,
       round(regr_intercept(total, x), 9) AS fitted_total,
       CASE WHEN min(total) < max(total) THEN round(regr_r2(total, x), 9) END AS r_squared
FROM points
GROUP BY conflict, party, category_name
HAVING count(*) >= 3
