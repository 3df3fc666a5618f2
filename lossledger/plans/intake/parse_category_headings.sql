SELECT * EXCLUDE (counter, sentence)
FROM (SELECT DISTINCT * EXCLUDE (line_no, arrived_at) FROM {{heading_counters}})
