SELECT measurement_id, row_number() OVER (ORDER BY time_point_hours, measurement_id) AS position, time_point_hours, cumulative_release_pct FROM r_accepted WHERE batch_id = 1
