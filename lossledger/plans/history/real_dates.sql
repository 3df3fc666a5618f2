-- The stored as_of texts that are calendar dates.
SELECT as_of, try_cast(as_of AS DATE) AS on_day
FROM (SELECT as_of FROM stored_losses UNION SELECT as_of FROM stored_summary)
WHERE length(as_of) = 10 AND on_day::VARCHAR = as_of
