SELECT conflict, party, category_name, as_of,
       lag(as_of) OVER w AS previous_as_of,
       max(total) AS total,
       max(destroyed)::BIGINT - lag(max(destroyed)) OVER w AS new_destroyed,
       max(damaged)::BIGINT - lag(max(damaged)) OVER w AS new_damaged,
       max(abandoned)::BIGINT - lag(max(abandoned)) OVER w AS new_abandoned,
       max(captured)::BIGINT - lag(max(captured)) OVER w AS new_captured,
       max(total)::BIGINT - lag(max(total)) OVER w AS new_total
FROM stored_summary
GROUP BY conflict, party, category_name, as_of
WINDOW w AS (PARTITION BY conflict, party, category_name ORDER BY as_of)
