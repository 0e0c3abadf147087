SELECT polymer_name, formulation_code, polymer_conc_pct, mixing_speed_rpm, avg_48h, global_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY polymer_name ORDER BY formulation_code) AS rn FROM (SELECT formulation_code, polymer_name, polymer_conc_pct, mixing_speed_rpm, valid_batches, avg_1h, avg_48h,
       rank() OVER (ORDER BY avg_48h DESC NULLS LAST) AS global_rank,
       rank() OVER (PARTITION BY polymer_name ORDER BY avg_48h DESC NULLS LAST) AS rank_in_polymer,
       rank() OVER (PARTITION BY polymer_name ORDER BY avg_48h DESC NULLS LAST) = 1 AS best_in_class
FROM (SELECT formulation_code, polymer_name, polymer_conc_pct, mixing_speed_rpm, count(DISTINCT batch_id) AS valid_batches,
       CAST((2 * (sum(CAST(round((CASE WHEN time_point_hours = 1 THEN cumulative_release_pct END) * 1000000) AS HUGEINT))) * 10 + (count(CASE WHEN time_point_hours = 1 THEN cumulative_release_pct END)) * 1000000) // NULLIF(2 * (count(CASE WHEN time_point_hours = 1 THEN cumulative_release_pct END)) * 1000000, 0) AS DOUBLE) / 10 AS avg_1h, CAST((2 * (sum(CAST(round((CASE WHEN time_point_hours = 48 THEN cumulative_release_pct END) * 1000000) AS HUGEINT))) * 10 + (count(CASE WHEN time_point_hours = 48 THEN cumulative_release_pct END)) * 1000000) // NULLIF(2 * (count(CASE WHEN time_point_hours = 48 THEN cumulative_release_pct END)) * 1000000, 0) AS DOUBLE) / 10 AS avg_48h FROM (SELECT r.measurement_id, r.batch_id, b.batch_code, b.formulation_id, f.formulation_code, f.polymer_id, p.polymer_name,
       p.polymer_type, f.polymer_conc_pct, f.mixing_speed_rpm, r.time_point_hours, r.cumulative_release_pct
FROM r_accepted r JOIN b_accepted b USING (batch_id) JOIN f_accepted f ON f.formulation_id = b.formulation_id
JOIN p_accepted p ON p.polymer_id = f.polymer_id WHERE b.is_valid = 1) GROUP BY ALL)) WHERE rank_in_polymer = 1) WHERE rn = 1
