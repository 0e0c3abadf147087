SELECT polymer_name, formulation_count, release_type AS dominant_release_type, n AS dominant_count FROM (
  SELECT polymer_name, release_type, n, sum(n) OVER (PARTITION BY polymer_name) AS formulation_count,
         row_number() OVER (PARTITION BY polymer_name ORDER BY n DESC, release_type) AS rn
  FROM (SELECT polymer_name, release_type, count(*) AS n FROM (SELECT formulation_code, polymer_name, polymer_conc_pct, CAST(k1 AS DOUBLE) / 10 AS avg_1h,
       CAST(k8 AS DOUBLE) / 10 AS avg_8h, CAST(k48 AS DOUBLE) / 10 AS avg_48h,
       CASE WHEN k1 IS NOT NULL AND k48 IS NOT NULL AND k48 <> 0 THEN CAST((2 * 1000 * k1 + k48) // (2 * k48) AS DOUBLE) / 10 END AS burst_ratio_pct,
       CASE WHEN k1 IS NOT NULL AND k48 IS NOT NULL AND k48 <> 0 AND k1 * 5 > k48 THEN 'Rapid Burst'
            WHEN k1 IS NOT NULL AND k48 IS NOT NULL AND k48 <> 0 AND k1 * 100 < k48 * 13 THEN 'Sustained'
            ELSE 'Intermediate' END AS release_type
FROM (SELECT formulation_code, polymer_name, polymer_conc_pct, ((2 * sum(CAST(round((CASE WHEN time_point_hours = 1 THEN cumulative_release_pct END) * 1000000) AS HUGEINT)) * 10 + count(CASE WHEN time_point_hours = 1 THEN cumulative_release_pct END) * 1000000) // NULLIF(2 * count(CASE WHEN time_point_hours = 1 THEN cumulative_release_pct END) * 1000000, 0)) AS k1, ((2 * sum(CAST(round((CASE WHEN time_point_hours = 8 THEN cumulative_release_pct END) * 1000000) AS HUGEINT)) * 10 + count(CASE WHEN time_point_hours = 8 THEN cumulative_release_pct END) * 1000000) // NULLIF(2 * count(CASE WHEN time_point_hours = 8 THEN cumulative_release_pct END) * 1000000, 0)) AS k8, ((2 * sum(CAST(round((CASE WHEN time_point_hours = 48 THEN cumulative_release_pct END) * 1000000) AS HUGEINT)) * 10 + count(CASE WHEN time_point_hours = 48 THEN cumulative_release_pct END) * 1000000) // NULLIF(2 * count(CASE WHEN time_point_hours = 48 THEN cumulative_release_pct END) * 1000000, 0)) AS k48
      FROM (SELECT r.measurement_id, r.batch_id, b.batch_code, b.formulation_id, f.formulation_code, f.polymer_id, p.polymer_name,
       p.polymer_type, f.polymer_conc_pct, f.mixing_speed_rpm, r.time_point_hours, r.cumulative_release_pct
FROM r_accepted r JOIN b_accepted b USING (batch_id) JOIN f_accepted f ON f.formulation_id = b.formulation_id
JOIN p_accepted p ON p.polymer_id = f.polymer_id WHERE b.is_valid = 1) GROUP BY ALL)) GROUP BY ALL)) WHERE rn = 1
