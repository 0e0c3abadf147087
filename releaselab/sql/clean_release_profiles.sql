SELECT measurement_id, batch_id, CAST(trunc(time_point_hours) AS BIGINT) AS time_point_hours,
       cumulative_release_pct, ph_value, CAST(strptime(created_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS created_at
FROM r_accepted
