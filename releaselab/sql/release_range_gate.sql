SELECT DISTINCT measurement_id, batch_id, time_point_hours, cumulative_release_pct FROM (SELECT DISTINCT * FROM release_profiles) WHERE cumulative_release_pct < 0 OR cumulative_release_pct > 100
