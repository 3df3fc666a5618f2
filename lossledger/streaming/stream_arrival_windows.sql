SELECT to_timestamp((floor(epoch(arrived_at) / 21600) - steps_back) * 21600) AS window_start,
       conflict,
       count(*) AS n_rows,
       count(problem) AS n_refused,
       count(*) FILTER (problem IS NULL AND as_of < make_timestamp(epoch_us(arrived_at))::DATE::VARCHAR)
           AS n_late,
       count(*) FILTER (coalesce(trim(loss_proof, ' '), '') = '') AS n_without_proof
FROM snapshot_rows JOIN {{resolved_file_names}} USING (file_path), range(4) AS steps(steps_back)
GROUP BY ALL
