SELECT row_number() OVER (ORDER BY avg_release_pct DESC NULLS LAST, polymer_name) AS position, polymer_name, polymer_type,
       valid_batches, avg_release_pct, min_release_pct, max_release_pct, variability_range,
       CASE WHEN variability_range < 10 THEN 'Excellent' WHEN variability_range < 20 THEN 'Good' ELSE 'Variable' END AS consistency
FROM (SELECT polymer_name, polymer_type, count(DISTINCT batch_id) AS valid_batches,
             CAST((2 * (sum(CAST(round((cumulative_release_pct) * 1000000) AS HUGEINT))) * 10 + (count(cumulative_release_pct)) * 1000000) // NULLIF(2 * (count(cumulative_release_pct)) * 1000000, 0) AS DOUBLE) / 10 AS avg_release_pct,
             CAST(round(CAST(min(cumulative_release_pct) AS DECIMAL(18,6)), 1) AS DOUBLE) AS min_release_pct,
             CAST(round(CAST(max(cumulative_release_pct) AS DECIMAL(18,6)), 1) AS DOUBLE) AS max_release_pct,
             CAST(round(CAST(max(cumulative_release_pct) AS DECIMAL(18,6)) - CAST(min(cumulative_release_pct) AS DECIMAL(18,6)), 1) AS DOUBLE) AS variability_range
      FROM (SELECT r.measurement_id, r.batch_id, b.batch_code, b.formulation_id, f.formulation_code, f.polymer_id, p.polymer_name,
       p.polymer_type, f.polymer_conc_pct, f.mixing_speed_rpm, r.time_point_hours, r.cumulative_release_pct
FROM r_accepted r JOIN b_accepted b USING (batch_id) JOIN f_accepted f ON f.formulation_id = b.formulation_id
JOIN p_accepted p ON p.polymer_id = f.polymer_id WHERE b.is_valid = 1) WHERE time_point_hours = 48 GROUP BY ALL)
