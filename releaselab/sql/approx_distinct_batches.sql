SELECT polymer_name, batch_month, count(DISTINCT batch_id) AS approx_batches FROM (SELECT d.batch_id, d.batch_code, d.formulation_code, d.polymer_name, d.polymer_type, d.molecular_weight_kda,
       d.polymer_conc_pct, d.mixing_speed_rpm, d.temperature_c, d.drug_loading_pct, d.solvent, d.batch_date,
       d.batch_month, d.batch_quarter, d.yield_pct, r.time_point_hours, r.cumulative_release_pct, d.burst_ratio,
       d.release_behaviour, d.conc_group
FROM (SELECT measurement_id, batch_id, CAST(trunc(time_point_hours) AS BIGINT) AS time_point_hours,
       cumulative_release_pct, ph_value, CAST(strptime(created_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS created_at
FROM r_accepted) r JOIN (SELECT b.batch_id, b.batch_code, f.formulation_code, p.polymer_name, p.polymer_type, p.molecular_weight_kda,
       f.polymer_conc_pct, f.mixing_speed_rpm, f.temperature_c, f.drug_loading_pct, f.solvent, b.batch_date,
       strftime(b.batch_date, '%Y-%m') AS batch_month,
       strftime(b.batch_date, '%Y') || 'Q' || CAST(quarter(b.batch_date) AS VARCHAR) AS batch_quarter,
       b.yield_pct, bs.burst_ratio,
       CASE WHEN bs.burst_ratio > 20 THEN 'Rapid Burst' WHEN bs.burst_ratio < 13 THEN 'Sustained' ELSE 'Intermediate' END AS release_behaviour,
       CASE WHEN f.polymer_conc_pct > 0 AND f.polymer_conc_pct <= 10 THEN 'Low (≤10%)'
            WHEN f.polymer_conc_pct > 10 AND f.polymer_conc_pct <= 15 THEN 'Medium (11–15%)'
            WHEN f.polymer_conc_pct > 15 AND f.polymer_conc_pct <= 50 THEN 'High (>15%)' END AS conc_group,
       bs.s48, bs.n48
FROM (SELECT batch_id, batch_code, formulation_id,
       CAST(strptime(regexp_replace(batch_date, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '%Y-%m-%d') AS DATE) AS batch_date,
       is_valid = 1 AS is_valid, yield_pct,
       coalesce(failure_reason, 'No failure — valid batch') AS failure_reason, notes,
       CAST(strptime(created_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS created_at
FROM b_accepted) b JOIN f_accepted f USING (formulation_id) JOIN p_accepted p ON p.polymer_id = f.polymer_id
LEFT JOIN (SELECT batch_id, CASE WHEN n1 > 0 AND n48 > 0 THEN CAST(CASE WHEN 2 * ((1000 * s1 * n48) % NULLIF(n1 * s48, 0)) > NULLIF(n1 * s48, 0) THEN (1000 * s1 * n48) // NULLIF(n1 * s48, 0) + 1 WHEN 2 * ((1000 * s1 * n48) % NULLIF(n1 * s48, 0)) = NULLIF(n1 * s48, 0) THEN (1000 * s1 * n48) // NULLIF(n1 * s48, 0) + (((1000 * s1 * n48) // NULLIF(n1 * s48, 0)) % 2) ELSE (1000 * s1 * n48) // NULLIF(n1 * s48, 0) END AS DOUBLE) / 10 END AS burst_ratio, s48, n48 FROM (SELECT batch_id,
       sum(CAST(round((CASE WHEN time_point_hours = 1 THEN cumulative_release_pct END) * 1000000) AS HUGEINT)) AS s1,
       count(CASE WHEN time_point_hours = 1 THEN cumulative_release_pct END) AS n1,
       sum(CAST(round((CASE WHEN time_point_hours = 48 THEN cumulative_release_pct END) * 1000000) AS HUGEINT)) AS s48,
       count(CASE WHEN time_point_hours = 48 THEN cumulative_release_pct END) AS n48
FROM (SELECT measurement_id, batch_id, CAST(trunc(time_point_hours) AS BIGINT) AS time_point_hours,
       cumulative_release_pct, ph_value, CAST(strptime(created_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS created_at
FROM r_accepted) GROUP BY batch_id)) bs USING (batch_id)
WHERE b.is_valid) d USING (batch_id)) GROUP BY ALL
