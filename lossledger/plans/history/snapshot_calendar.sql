-- Each list's snapshots in text order.
SELECT *, row_number() OVER w AS snapshot_no,
       lag(as_of) OVER w AS previous_as_of, lead(as_of) OVER w AS next_as_of
FROM (SELECT DISTINCT conflict, party, as_of FROM stored_losses)
WINDOW w AS (PARTITION BY conflict, party ORDER BY as_of)
