-- Each series' greatest total per real date.
SELECT conflict, party, category_name, on_day, max(total) AS total,
       dense_rank() OVER (ORDER BY conflict, party, category_name) AS series_no
FROM stored_summary JOIN {{real_dates}} USING (as_of)
WHERE total IS NOT NULL
GROUP BY conflict, party, category_name, on_day
