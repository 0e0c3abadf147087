SELECT measurement_id, batch_id, time_point_hours, cumulative_release_pct, rp AS repaired_pct, rp <> cumulative_release_pct AS changed FROM (
  SELECT *, max(cumulative_release_pct) OVER (PARTITION BY batch_id ORDER BY time_point_hours, measurement_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rp FROM r_accepted)
