SELECT r.measurement_id, r.batch_id, b.batch_code, b.formulation_id, f.formulation_code, f.polymer_id, p.polymer_name,
       p.polymer_type, f.polymer_conc_pct, f.mixing_speed_rpm, r.time_point_hours, r.cumulative_release_pct
FROM r_accepted r JOIN b_accepted b USING (batch_id) JOIN f_accepted f ON f.formulation_id = b.formulation_id
JOIN p_accepted p ON p.polymer_id = f.polymer_id WHERE b.is_valid = 1
