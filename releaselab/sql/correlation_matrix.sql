SELECT * FROM (WITH e AS (SELECT * FROM (SELECT d.batch_id, d.batch_code, d.formulation_code, d.polymer_name, d.polymer_type, d.molecular_weight_kda,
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
WHERE b.is_valid) d USING (batch_id)) WHERE time_point_hours = 48) SELECT 1 AS pos_a, 'polymer_conc_pct' AS col_a, 1 AS pos_b, 'polymer_conc_pct' AS col_b, CASE WHEN min(CASE WHEN (polymer_conc_pct) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN polymer_conc_pct END) < max(CASE WHEN (polymer_conc_pct) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN polymer_conc_pct END) AND min(CASE WHEN (polymer_conc_pct) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN polymer_conc_pct END) < max(CASE WHEN (polymer_conc_pct) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN polymer_conc_pct END) THEN greatest(-1.0, least(1.0, regr_sxy(polymer_conc_pct, polymer_conc_pct) / sqrt(regr_sxx(polymer_conc_pct, polymer_conc_pct) * regr_syy(polymer_conc_pct, polymer_conc_pct)))) END AS r FROM e UNION ALL SELECT 2 AS pos_a, 'mixing_speed_rpm' AS col_a, 1 AS pos_b, 'polymer_conc_pct' AS col_b, CASE WHEN min(CASE WHEN (mixing_speed_rpm) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN mixing_speed_rpm END) < max(CASE WHEN (mixing_speed_rpm) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN mixing_speed_rpm END) AND min(CASE WHEN (mixing_speed_rpm) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN polymer_conc_pct END) < max(CASE WHEN (mixing_speed_rpm) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN polymer_conc_pct END) THEN greatest(-1.0, least(1.0, regr_sxy(polymer_conc_pct, mixing_speed_rpm) / sqrt(regr_sxx(polymer_conc_pct, mixing_speed_rpm) * regr_syy(polymer_conc_pct, mixing_speed_rpm)))) END AS r FROM e UNION ALL SELECT 2 AS pos_a, 'mixing_speed_rpm' AS col_a, 2 AS pos_b, 'mixing_speed_rpm' AS col_b, CASE WHEN min(CASE WHEN (mixing_speed_rpm) IS NOT NULL AND (mixing_speed_rpm) IS NOT NULL THEN mixing_speed_rpm END) < max(CASE WHEN (mixing_speed_rpm) IS NOT NULL AND (mixing_speed_rpm) IS NOT NULL THEN mixing_speed_rpm END) AND min(CASE WHEN (mixing_speed_rpm) IS NOT NULL AND (mixing_speed_rpm) IS NOT NULL THEN mixing_speed_rpm END) < max(CASE WHEN (mixing_speed_rpm) IS NOT NULL AND (mixing_speed_rpm) IS NOT NULL THEN mixing_speed_rpm END) THEN greatest(-1.0, least(1.0, regr_sxy(mixing_speed_rpm, mixing_speed_rpm) / sqrt(regr_sxx(mixing_speed_rpm, mixing_speed_rpm) * regr_syy(mixing_speed_rpm, mixing_speed_rpm)))) END AS r FROM e UNION ALL SELECT 3 AS pos_a, 'temperature_c' AS col_a, 1 AS pos_b, 'polymer_conc_pct' AS col_b, CASE WHEN min(CASE WHEN (temperature_c) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN temperature_c END) < max(CASE WHEN (temperature_c) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN temperature_c END) AND min(CASE WHEN (temperature_c) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN polymer_conc_pct END) < max(CASE WHEN (temperature_c) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN polymer_conc_pct END) THEN greatest(-1.0, least(1.0, regr_sxy(polymer_conc_pct, temperature_c) / sqrt(regr_sxx(polymer_conc_pct, temperature_c) * regr_syy(polymer_conc_pct, temperature_c)))) END AS r FROM e UNION ALL SELECT 3 AS pos_a, 'temperature_c' AS col_a, 2 AS pos_b, 'mixing_speed_rpm' AS col_b, CASE WHEN min(CASE WHEN (temperature_c) IS NOT NULL AND (mixing_speed_rpm) IS NOT NULL THEN temperature_c END) < max(CASE WHEN (temperature_c) IS NOT NULL AND (mixing_speed_rpm) IS NOT NULL THEN temperature_c END) AND min(CASE WHEN (temperature_c) IS NOT NULL AND (mixing_speed_rpm) IS NOT NULL THEN mixing_speed_rpm END) < max(CASE WHEN (temperature_c) IS NOT NULL AND (mixing_speed_rpm) IS NOT NULL THEN mixing_speed_rpm END) THEN greatest(-1.0, least(1.0, regr_sxy(mixing_speed_rpm, temperature_c) / sqrt(regr_sxx(mixing_speed_rpm, temperature_c) * regr_syy(mixing_speed_rpm, temperature_c)))) END AS r FROM e UNION ALL SELECT 3 AS pos_a, 'temperature_c' AS col_a, 3 AS pos_b, 'temperature_c' AS col_b, CASE WHEN min(CASE WHEN (temperature_c) IS NOT NULL AND (temperature_c) IS NOT NULL THEN temperature_c END) < max(CASE WHEN (temperature_c) IS NOT NULL AND (temperature_c) IS NOT NULL THEN temperature_c END) AND min(CASE WHEN (temperature_c) IS NOT NULL AND (temperature_c) IS NOT NULL THEN temperature_c END) < max(CASE WHEN (temperature_c) IS NOT NULL AND (temperature_c) IS NOT NULL THEN temperature_c END) THEN greatest(-1.0, least(1.0, regr_sxy(temperature_c, temperature_c) / sqrt(regr_sxx(temperature_c, temperature_c) * regr_syy(temperature_c, temperature_c)))) END AS r FROM e UNION ALL SELECT 4 AS pos_a, 'drug_loading_pct' AS col_a, 1 AS pos_b, 'polymer_conc_pct' AS col_b, CASE WHEN min(CASE WHEN (drug_loading_pct) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN drug_loading_pct END) < max(CASE WHEN (drug_loading_pct) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN drug_loading_pct END) AND min(CASE WHEN (drug_loading_pct) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN polymer_conc_pct END) < max(CASE WHEN (drug_loading_pct) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN polymer_conc_pct END) THEN greatest(-1.0, least(1.0, regr_sxy(polymer_conc_pct, drug_loading_pct) / sqrt(regr_sxx(polymer_conc_pct, drug_loading_pct) * regr_syy(polymer_conc_pct, drug_loading_pct)))) END AS r FROM e UNION ALL SELECT 4 AS pos_a, 'drug_loading_pct' AS col_a, 2 AS pos_b, 'mixing_speed_rpm' AS col_b, CASE WHEN min(CASE WHEN (drug_loading_pct) IS NOT NULL AND (mixing_speed_rpm) IS NOT NULL THEN drug_loading_pct END) < max(CASE WHEN (drug_loading_pct) IS NOT NULL AND (mixing_speed_rpm) IS NOT NULL THEN drug_loading_pct END) AND min(CASE WHEN (drug_loading_pct) IS NOT NULL AND (mixing_speed_rpm) IS NOT NULL THEN mixing_speed_rpm END) < max(CASE WHEN (drug_loading_pct) IS NOT NULL AND (mixing_speed_rpm) IS NOT NULL THEN mixing_speed_rpm END) THEN greatest(-1.0, least(1.0, regr_sxy(mixing_speed_rpm, drug_loading_pct) / sqrt(regr_sxx(mixing_speed_rpm, drug_loading_pct) * regr_syy(mixing_speed_rpm, drug_loading_pct)))) END AS r FROM e UNION ALL SELECT 4 AS pos_a, 'drug_loading_pct' AS col_a, 3 AS pos_b, 'temperature_c' AS col_b, CASE WHEN min(CASE WHEN (drug_loading_pct) IS NOT NULL AND (temperature_c) IS NOT NULL THEN drug_loading_pct END) < max(CASE WHEN (drug_loading_pct) IS NOT NULL AND (temperature_c) IS NOT NULL THEN drug_loading_pct END) AND min(CASE WHEN (drug_loading_pct) IS NOT NULL AND (temperature_c) IS NOT NULL THEN temperature_c END) < max(CASE WHEN (drug_loading_pct) IS NOT NULL AND (temperature_c) IS NOT NULL THEN temperature_c END) THEN greatest(-1.0, least(1.0, regr_sxy(temperature_c, drug_loading_pct) / sqrt(regr_sxx(temperature_c, drug_loading_pct) * regr_syy(temperature_c, drug_loading_pct)))) END AS r FROM e UNION ALL SELECT 4 AS pos_a, 'drug_loading_pct' AS col_a, 4 AS pos_b, 'drug_loading_pct' AS col_b, CASE WHEN min(CASE WHEN (drug_loading_pct) IS NOT NULL AND (drug_loading_pct) IS NOT NULL THEN drug_loading_pct END) < max(CASE WHEN (drug_loading_pct) IS NOT NULL AND (drug_loading_pct) IS NOT NULL THEN drug_loading_pct END) AND min(CASE WHEN (drug_loading_pct) IS NOT NULL AND (drug_loading_pct) IS NOT NULL THEN drug_loading_pct END) < max(CASE WHEN (drug_loading_pct) IS NOT NULL AND (drug_loading_pct) IS NOT NULL THEN drug_loading_pct END) THEN greatest(-1.0, least(1.0, regr_sxy(drug_loading_pct, drug_loading_pct) / sqrt(regr_sxx(drug_loading_pct, drug_loading_pct) * regr_syy(drug_loading_pct, drug_loading_pct)))) END AS r FROM e UNION ALL SELECT 5 AS pos_a, 'molecular_weight_kda' AS col_a, 1 AS pos_b, 'polymer_conc_pct' AS col_b, CASE WHEN min(CASE WHEN (molecular_weight_kda) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN molecular_weight_kda END) < max(CASE WHEN (molecular_weight_kda) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN molecular_weight_kda END) AND min(CASE WHEN (molecular_weight_kda) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN polymer_conc_pct END) < max(CASE WHEN (molecular_weight_kda) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN polymer_conc_pct END) THEN greatest(-1.0, least(1.0, regr_sxy(polymer_conc_pct, molecular_weight_kda) / sqrt(regr_sxx(polymer_conc_pct, molecular_weight_kda) * regr_syy(polymer_conc_pct, molecular_weight_kda)))) END AS r FROM e UNION ALL SELECT 5 AS pos_a, 'molecular_weight_kda' AS col_a, 2 AS pos_b, 'mixing_speed_rpm' AS col_b, CASE WHEN min(CASE WHEN (molecular_weight_kda) IS NOT NULL AND (mixing_speed_rpm) IS NOT NULL THEN molecular_weight_kda END) < max(CASE WHEN (molecular_weight_kda) IS NOT NULL AND (mixing_speed_rpm) IS NOT NULL THEN molecular_weight_kda END) AND min(CASE WHEN (molecular_weight_kda) IS NOT NULL AND (mixing_speed_rpm) IS NOT NULL THEN mixing_speed_rpm END) < max(CASE WHEN (molecular_weight_kda) IS NOT NULL AND (mixing_speed_rpm) IS NOT NULL THEN mixing_speed_rpm END) THEN greatest(-1.0, least(1.0, regr_sxy(mixing_speed_rpm, molecular_weight_kda) / sqrt(regr_sxx(mixing_speed_rpm, molecular_weight_kda) * regr_syy(mixing_speed_rpm, molecular_weight_kda)))) END AS r FROM e UNION ALL SELECT 5 AS pos_a, 'molecular_weight_kda' AS col_a, 3 AS pos_b, 'temperature_c' AS col_b, CASE WHEN min(CASE WHEN (molecular_weight_kda) IS NOT NULL AND (temperature_c) IS NOT NULL THEN molecular_weight_kda END) < max(CASE WHEN (molecular_weight_kda) IS NOT NULL AND (temperature_c) IS NOT NULL THEN molecular_weight_kda END) AND min(CASE WHEN (molecular_weight_kda) IS NOT NULL AND (temperature_c) IS NOT NULL THEN temperature_c END) < max(CASE WHEN (molecular_weight_kda) IS NOT NULL AND (temperature_c) IS NOT NULL THEN temperature_c END) THEN greatest(-1.0, least(1.0, regr_sxy(temperature_c, molecular_weight_kda) / sqrt(regr_sxx(temperature_c, molecular_weight_kda) * regr_syy(temperature_c, molecular_weight_kda)))) END AS r FROM e UNION ALL SELECT 5 AS pos_a, 'molecular_weight_kda' AS col_a, 4 AS pos_b, 'drug_loading_pct' AS col_b, CASE WHEN min(CASE WHEN (molecular_weight_kda) IS NOT NULL AND (drug_loading_pct) IS NOT NULL THEN molecular_weight_kda END) < max(CASE WHEN (molecular_weight_kda) IS NOT NULL AND (drug_loading_pct) IS NOT NULL THEN molecular_weight_kda END) AND min(CASE WHEN (molecular_weight_kda) IS NOT NULL AND (drug_loading_pct) IS NOT NULL THEN drug_loading_pct END) < max(CASE WHEN (molecular_weight_kda) IS NOT NULL AND (drug_loading_pct) IS NOT NULL THEN drug_loading_pct END) THEN greatest(-1.0, least(1.0, regr_sxy(drug_loading_pct, molecular_weight_kda) / sqrt(regr_sxx(drug_loading_pct, molecular_weight_kda) * regr_syy(drug_loading_pct, molecular_weight_kda)))) END AS r FROM e UNION ALL SELECT 5 AS pos_a, 'molecular_weight_kda' AS col_a, 5 AS pos_b, 'molecular_weight_kda' AS col_b, CASE WHEN min(CASE WHEN (molecular_weight_kda) IS NOT NULL AND (molecular_weight_kda) IS NOT NULL THEN molecular_weight_kda END) < max(CASE WHEN (molecular_weight_kda) IS NOT NULL AND (molecular_weight_kda) IS NOT NULL THEN molecular_weight_kda END) AND min(CASE WHEN (molecular_weight_kda) IS NOT NULL AND (molecular_weight_kda) IS NOT NULL THEN molecular_weight_kda END) < max(CASE WHEN (molecular_weight_kda) IS NOT NULL AND (molecular_weight_kda) IS NOT NULL THEN molecular_weight_kda END) THEN greatest(-1.0, least(1.0, regr_sxy(molecular_weight_kda, molecular_weight_kda) / sqrt(regr_sxx(molecular_weight_kda, molecular_weight_kda) * regr_syy(molecular_weight_kda, molecular_weight_kda)))) END AS r FROM e UNION ALL SELECT 6 AS pos_a, 'yield_pct' AS col_a, 1 AS pos_b, 'polymer_conc_pct' AS col_b, CASE WHEN min(CASE WHEN (yield_pct) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN yield_pct END) < max(CASE WHEN (yield_pct) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN yield_pct END) AND min(CASE WHEN (yield_pct) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN polymer_conc_pct END) < max(CASE WHEN (yield_pct) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN polymer_conc_pct END) THEN greatest(-1.0, least(1.0, regr_sxy(polymer_conc_pct, yield_pct) / sqrt(regr_sxx(polymer_conc_pct, yield_pct) * regr_syy(polymer_conc_pct, yield_pct)))) END AS r FROM e UNION ALL SELECT 6 AS pos_a, 'yield_pct' AS col_a, 2 AS pos_b, 'mixing_speed_rpm' AS col_b, CASE WHEN min(CASE WHEN (yield_pct) IS NOT NULL AND (mixing_speed_rpm) IS NOT NULL THEN yield_pct END) < max(CASE WHEN (yield_pct) IS NOT NULL AND (mixing_speed_rpm) IS NOT NULL THEN yield_pct END) AND min(CASE WHEN (yield_pct) IS NOT NULL AND (mixing_speed_rpm) IS NOT NULL THEN mixing_speed_rpm END) < max(CASE WHEN (yield_pct) IS NOT NULL AND (mixing_speed_rpm) IS NOT NULL THEN mixing_speed_rpm END) THEN greatest(-1.0, least(1.0, regr_sxy(mixing_speed_rpm, yield_pct) / sqrt(regr_sxx(mixing_speed_rpm, yield_pct) * regr_syy(mixing_speed_rpm, yield_pct)))) END AS r FROM e UNION ALL SELECT 6 AS pos_a, 'yield_pct' AS col_a, 3 AS pos_b, 'temperature_c' AS col_b, CASE WHEN min(CASE WHEN (yield_pct) IS NOT NULL AND (temperature_c) IS NOT NULL THEN yield_pct END) < max(CASE WHEN (yield_pct) IS NOT NULL AND (temperature_c) IS NOT NULL THEN yield_pct END) AND min(CASE WHEN (yield_pct) IS NOT NULL AND (temperature_c) IS NOT NULL THEN temperature_c END) < max(CASE WHEN (yield_pct) IS NOT NULL AND (temperature_c) IS NOT NULL THEN temperature_c END) THEN greatest(-1.0, least(1.0, regr_sxy(temperature_c, yield_pct) / sqrt(regr_sxx(temperature_c, yield_pct) * regr_syy(temperature_c, yield_pct)))) END AS r FROM e UNION ALL SELECT 6 AS pos_a, 'yield_pct' AS col_a, 4 AS pos_b, 'drug_loading_pct' AS col_b, CASE WHEN min(CASE WHEN (yield_pct) IS NOT NULL AND (drug_loading_pct) IS NOT NULL THEN yield_pct END) < max(CASE WHEN (yield_pct) IS NOT NULL AND (drug_loading_pct) IS NOT NULL THEN yield_pct END) AND min(CASE WHEN (yield_pct) IS NOT NULL AND (drug_loading_pct) IS NOT NULL THEN drug_loading_pct END) < max(CASE WHEN (yield_pct) IS NOT NULL AND (drug_loading_pct) IS NOT NULL THEN drug_loading_pct END) THEN greatest(-1.0, least(1.0, regr_sxy(drug_loading_pct, yield_pct) / sqrt(regr_sxx(drug_loading_pct, yield_pct) * regr_syy(drug_loading_pct, yield_pct)))) END AS r FROM e UNION ALL SELECT 6 AS pos_a, 'yield_pct' AS col_a, 5 AS pos_b, 'molecular_weight_kda' AS col_b, CASE WHEN min(CASE WHEN (yield_pct) IS NOT NULL AND (molecular_weight_kda) IS NOT NULL THEN yield_pct END) < max(CASE WHEN (yield_pct) IS NOT NULL AND (molecular_weight_kda) IS NOT NULL THEN yield_pct END) AND min(CASE WHEN (yield_pct) IS NOT NULL AND (molecular_weight_kda) IS NOT NULL THEN molecular_weight_kda END) < max(CASE WHEN (yield_pct) IS NOT NULL AND (molecular_weight_kda) IS NOT NULL THEN molecular_weight_kda END) THEN greatest(-1.0, least(1.0, regr_sxy(molecular_weight_kda, yield_pct) / sqrt(regr_sxx(molecular_weight_kda, yield_pct) * regr_syy(molecular_weight_kda, yield_pct)))) END AS r FROM e UNION ALL SELECT 6 AS pos_a, 'yield_pct' AS col_a, 6 AS pos_b, 'yield_pct' AS col_b, CASE WHEN min(CASE WHEN (yield_pct) IS NOT NULL AND (yield_pct) IS NOT NULL THEN yield_pct END) < max(CASE WHEN (yield_pct) IS NOT NULL AND (yield_pct) IS NOT NULL THEN yield_pct END) AND min(CASE WHEN (yield_pct) IS NOT NULL AND (yield_pct) IS NOT NULL THEN yield_pct END) < max(CASE WHEN (yield_pct) IS NOT NULL AND (yield_pct) IS NOT NULL THEN yield_pct END) THEN greatest(-1.0, least(1.0, regr_sxy(yield_pct, yield_pct) / sqrt(regr_sxx(yield_pct, yield_pct) * regr_syy(yield_pct, yield_pct)))) END AS r FROM e UNION ALL SELECT 7 AS pos_a, 'burst_ratio' AS col_a, 1 AS pos_b, 'polymer_conc_pct' AS col_b, CASE WHEN min(CASE WHEN (burst_ratio) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN burst_ratio END) < max(CASE WHEN (burst_ratio) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN burst_ratio END) AND min(CASE WHEN (burst_ratio) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN polymer_conc_pct END) < max(CASE WHEN (burst_ratio) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN polymer_conc_pct END) THEN greatest(-1.0, least(1.0, regr_sxy(polymer_conc_pct, burst_ratio) / sqrt(regr_sxx(polymer_conc_pct, burst_ratio) * regr_syy(polymer_conc_pct, burst_ratio)))) END AS r FROM e UNION ALL SELECT 7 AS pos_a, 'burst_ratio' AS col_a, 2 AS pos_b, 'mixing_speed_rpm' AS col_b, CASE WHEN min(CASE WHEN (burst_ratio) IS NOT NULL AND (mixing_speed_rpm) IS NOT NULL THEN burst_ratio END) < max(CASE WHEN (burst_ratio) IS NOT NULL AND (mixing_speed_rpm) IS NOT NULL THEN burst_ratio END) AND min(CASE WHEN (burst_ratio) IS NOT NULL AND (mixing_speed_rpm) IS NOT NULL THEN mixing_speed_rpm END) < max(CASE WHEN (burst_ratio) IS NOT NULL AND (mixing_speed_rpm) IS NOT NULL THEN mixing_speed_rpm END) THEN greatest(-1.0, least(1.0, regr_sxy(mixing_speed_rpm, burst_ratio) / sqrt(regr_sxx(mixing_speed_rpm, burst_ratio) * regr_syy(mixing_speed_rpm, burst_ratio)))) END AS r FROM e UNION ALL SELECT 7 AS pos_a, 'burst_ratio' AS col_a, 3 AS pos_b, 'temperature_c' AS col_b, CASE WHEN min(CASE WHEN (burst_ratio) IS NOT NULL AND (temperature_c) IS NOT NULL THEN burst_ratio END) < max(CASE WHEN (burst_ratio) IS NOT NULL AND (temperature_c) IS NOT NULL THEN burst_ratio END) AND min(CASE WHEN (burst_ratio) IS NOT NULL AND (temperature_c) IS NOT NULL THEN temperature_c END) < max(CASE WHEN (burst_ratio) IS NOT NULL AND (temperature_c) IS NOT NULL THEN temperature_c END) THEN greatest(-1.0, least(1.0, regr_sxy(temperature_c, burst_ratio) / sqrt(regr_sxx(temperature_c, burst_ratio) * regr_syy(temperature_c, burst_ratio)))) END AS r FROM e UNION ALL SELECT 7 AS pos_a, 'burst_ratio' AS col_a, 4 AS pos_b, 'drug_loading_pct' AS col_b, CASE WHEN min(CASE WHEN (burst_ratio) IS NOT NULL AND (drug_loading_pct) IS NOT NULL THEN burst_ratio END) < max(CASE WHEN (burst_ratio) IS NOT NULL AND (drug_loading_pct) IS NOT NULL THEN burst_ratio END) AND min(CASE WHEN (burst_ratio) IS NOT NULL AND (drug_loading_pct) IS NOT NULL THEN drug_loading_pct END) < max(CASE WHEN (burst_ratio) IS NOT NULL AND (drug_loading_pct) IS NOT NULL THEN drug_loading_pct END) THEN greatest(-1.0, least(1.0, regr_sxy(drug_loading_pct, burst_ratio) / sqrt(regr_sxx(drug_loading_pct, burst_ratio) * regr_syy(drug_loading_pct, burst_ratio)))) END AS r FROM e UNION ALL SELECT 7 AS pos_a, 'burst_ratio' AS col_a, 5 AS pos_b, 'molecular_weight_kda' AS col_b, CASE WHEN min(CASE WHEN (burst_ratio) IS NOT NULL AND (molecular_weight_kda) IS NOT NULL THEN burst_ratio END) < max(CASE WHEN (burst_ratio) IS NOT NULL AND (molecular_weight_kda) IS NOT NULL THEN burst_ratio END) AND min(CASE WHEN (burst_ratio) IS NOT NULL AND (molecular_weight_kda) IS NOT NULL THEN molecular_weight_kda END) < max(CASE WHEN (burst_ratio) IS NOT NULL AND (molecular_weight_kda) IS NOT NULL THEN molecular_weight_kda END) THEN greatest(-1.0, least(1.0, regr_sxy(molecular_weight_kda, burst_ratio) / sqrt(regr_sxx(molecular_weight_kda, burst_ratio) * regr_syy(molecular_weight_kda, burst_ratio)))) END AS r FROM e UNION ALL SELECT 7 AS pos_a, 'burst_ratio' AS col_a, 6 AS pos_b, 'yield_pct' AS col_b, CASE WHEN min(CASE WHEN (burst_ratio) IS NOT NULL AND (yield_pct) IS NOT NULL THEN burst_ratio END) < max(CASE WHEN (burst_ratio) IS NOT NULL AND (yield_pct) IS NOT NULL THEN burst_ratio END) AND min(CASE WHEN (burst_ratio) IS NOT NULL AND (yield_pct) IS NOT NULL THEN yield_pct END) < max(CASE WHEN (burst_ratio) IS NOT NULL AND (yield_pct) IS NOT NULL THEN yield_pct END) THEN greatest(-1.0, least(1.0, regr_sxy(yield_pct, burst_ratio) / sqrt(regr_sxx(yield_pct, burst_ratio) * regr_syy(yield_pct, burst_ratio)))) END AS r FROM e UNION ALL SELECT 7 AS pos_a, 'burst_ratio' AS col_a, 7 AS pos_b, 'burst_ratio' AS col_b, CASE WHEN min(CASE WHEN (burst_ratio) IS NOT NULL AND (burst_ratio) IS NOT NULL THEN burst_ratio END) < max(CASE WHEN (burst_ratio) IS NOT NULL AND (burst_ratio) IS NOT NULL THEN burst_ratio END) AND min(CASE WHEN (burst_ratio) IS NOT NULL AND (burst_ratio) IS NOT NULL THEN burst_ratio END) < max(CASE WHEN (burst_ratio) IS NOT NULL AND (burst_ratio) IS NOT NULL THEN burst_ratio END) THEN greatest(-1.0, least(1.0, regr_sxy(burst_ratio, burst_ratio) / sqrt(regr_sxx(burst_ratio, burst_ratio) * regr_syy(burst_ratio, burst_ratio)))) END AS r FROM e UNION ALL SELECT 8 AS pos_a, 'cumulative_release_pct' AS col_a, 1 AS pos_b, 'polymer_conc_pct' AS col_b, CASE WHEN min(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN cumulative_release_pct END) < max(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN cumulative_release_pct END) AND min(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN polymer_conc_pct END) < max(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (polymer_conc_pct) IS NOT NULL THEN polymer_conc_pct END) THEN greatest(-1.0, least(1.0, regr_sxy(polymer_conc_pct, cumulative_release_pct) / sqrt(regr_sxx(polymer_conc_pct, cumulative_release_pct) * regr_syy(polymer_conc_pct, cumulative_release_pct)))) END AS r FROM e UNION ALL SELECT 8 AS pos_a, 'cumulative_release_pct' AS col_a, 2 AS pos_b, 'mixing_speed_rpm' AS col_b, CASE WHEN min(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (mixing_speed_rpm) IS NOT NULL THEN cumulative_release_pct END) < max(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (mixing_speed_rpm) IS NOT NULL THEN cumulative_release_pct END) AND min(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (mixing_speed_rpm) IS NOT NULL THEN mixing_speed_rpm END) < max(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (mixing_speed_rpm) IS NOT NULL THEN mixing_speed_rpm END) THEN greatest(-1.0, least(1.0, regr_sxy(mixing_speed_rpm, cumulative_release_pct) / sqrt(regr_sxx(mixing_speed_rpm, cumulative_release_pct) * regr_syy(mixing_speed_rpm, cumulative_release_pct)))) END AS r FROM e UNION ALL SELECT 8 AS pos_a, 'cumulative_release_pct' AS col_a, 3 AS pos_b, 'temperature_c' AS col_b, CASE WHEN min(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (temperature_c) IS NOT NULL THEN cumulative_release_pct END) < max(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (temperature_c) IS NOT NULL THEN cumulative_release_pct END) AND min(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (temperature_c) IS NOT NULL THEN temperature_c END) < max(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (temperature_c) IS NOT NULL THEN temperature_c END) THEN greatest(-1.0, least(1.0, regr_sxy(temperature_c, cumulative_release_pct) / sqrt(regr_sxx(temperature_c, cumulative_release_pct) * regr_syy(temperature_c, cumulative_release_pct)))) END AS r FROM e UNION ALL SELECT 8 AS pos_a, 'cumulative_release_pct' AS col_a, 4 AS pos_b, 'drug_loading_pct' AS col_b, CASE WHEN min(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (drug_loading_pct) IS NOT NULL THEN cumulative_release_pct END) < max(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (drug_loading_pct) IS NOT NULL THEN cumulative_release_pct END) AND min(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (drug_loading_pct) IS NOT NULL THEN drug_loading_pct END) < max(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (drug_loading_pct) IS NOT NULL THEN drug_loading_pct END) THEN greatest(-1.0, least(1.0, regr_sxy(drug_loading_pct, cumulative_release_pct) / sqrt(regr_sxx(drug_loading_pct, cumulative_release_pct) * regr_syy(drug_loading_pct, cumulative_release_pct)))) END AS r FROM e UNION ALL SELECT 8 AS pos_a, 'cumulative_release_pct' AS col_a, 5 AS pos_b, 'molecular_weight_kda' AS col_b, CASE WHEN min(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (molecular_weight_kda) IS NOT NULL THEN cumulative_release_pct END) < max(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (molecular_weight_kda) IS NOT NULL THEN cumulative_release_pct END) AND min(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (molecular_weight_kda) IS NOT NULL THEN molecular_weight_kda END) < max(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (molecular_weight_kda) IS NOT NULL THEN molecular_weight_kda END) THEN greatest(-1.0, least(1.0, regr_sxy(molecular_weight_kda, cumulative_release_pct) / sqrt(regr_sxx(molecular_weight_kda, cumulative_release_pct) * regr_syy(molecular_weight_kda, cumulative_release_pct)))) END AS r FROM e UNION ALL SELECT 8 AS pos_a, 'cumulative_release_pct' AS col_a, 6 AS pos_b, 'yield_pct' AS col_b, CASE WHEN min(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (yield_pct) IS NOT NULL THEN cumulative_release_pct END) < max(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (yield_pct) IS NOT NULL THEN cumulative_release_pct END) AND min(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (yield_pct) IS NOT NULL THEN yield_pct END) < max(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (yield_pct) IS NOT NULL THEN yield_pct END) THEN greatest(-1.0, least(1.0, regr_sxy(yield_pct, cumulative_release_pct) / sqrt(regr_sxx(yield_pct, cumulative_release_pct) * regr_syy(yield_pct, cumulative_release_pct)))) END AS r FROM e UNION ALL SELECT 8 AS pos_a, 'cumulative_release_pct' AS col_a, 7 AS pos_b, 'burst_ratio' AS col_b, CASE WHEN min(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (burst_ratio) IS NOT NULL THEN cumulative_release_pct END) < max(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (burst_ratio) IS NOT NULL THEN cumulative_release_pct END) AND min(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (burst_ratio) IS NOT NULL THEN burst_ratio END) < max(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (burst_ratio) IS NOT NULL THEN burst_ratio END) THEN greatest(-1.0, least(1.0, regr_sxy(burst_ratio, cumulative_release_pct) / sqrt(regr_sxx(burst_ratio, cumulative_release_pct) * regr_syy(burst_ratio, cumulative_release_pct)))) END AS r FROM e UNION ALL SELECT 8 AS pos_a, 'cumulative_release_pct' AS col_a, 8 AS pos_b, 'cumulative_release_pct' AS col_b, CASE WHEN min(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (cumulative_release_pct) IS NOT NULL THEN cumulative_release_pct END) < max(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (cumulative_release_pct) IS NOT NULL THEN cumulative_release_pct END) AND min(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (cumulative_release_pct) IS NOT NULL THEN cumulative_release_pct END) < max(CASE WHEN (cumulative_release_pct) IS NOT NULL AND (cumulative_release_pct) IS NOT NULL THEN cumulative_release_pct END) THEN greatest(-1.0, least(1.0, regr_sxy(cumulative_release_pct, cumulative_release_pct) / sqrt(regr_sxx(cumulative_release_pct, cumulative_release_pct) * regr_syy(cumulative_release_pct, cumulative_release_pct)))) END AS r FROM e)
