WITH delivered AS {{accepted_files}}
SELECT file_path, as_of, conflict, party, n_rows,
       (make_timestamp(epoch_us(arrival))::DATE - try_cast(as_of AS DATE))::INT AS delay_days,
       EXISTS (
           SELECT 1 FROM delivered AS other
           WHERE other.conflict = own.conflict AND other.party = own.party
             AND other.as_of > own.as_of AND other.arrival < own.arrival
       ) AS out_of_order,
       lag(n_rows) OVER (PARTITION BY conflict, party ORDER BY as_of, arrival, file_path)
           AS n_previous_rows,
       coalesce(5 * n_rows < 4 * n_previous_rows, false) AS shrunk
FROM delivered AS own
