SELECT measurement_id, v.polymer_id, time_point_hours, cumulative_release_pct, e AS expected_pct, cumulative_release_pct - e AS residual FROM (
  SELECT v.*, greatest(0.0, least(100.0, k.plateau_pct * (1 - exp(-greatest(0.04, k.rate_k * (1 - 0.012 * (v.polymer_conc_pct - 5))) * pow(v.time_point_hours, k.exponent_n))))) AS e
  FROM (SELECT r.measurement_id, r.batch_id, b.batch_code, b.formulation_id, f.formulation_code, f.polymer_id, p.polymer_name,
       p.polymer_type, f.polymer_conc_pct, f.mixing_speed_rpm, r.time_point_hours, r.cumulative_release_pct
FROM r_accepted r JOIN b_accepted b USING (batch_id) JOIN f_accepted f ON f.formulation_id = b.formulation_id
JOIN p_accepted p ON p.polymer_id = f.polymer_id WHERE b.is_valid = 1) v JOIN kinetic_params k USING (polymer_id) WHERE v.time_point_hours > 0) v
