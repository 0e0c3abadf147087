SELECT table_name, coalesce(null_cells, 0) AS null_cells, CASE WHEN coalesce(null_cells, 0) = 0 THEN 'clean' ELSE 'nulls remain' END AS status FROM (SELECT 'polymers' AS table_name, sum((polymer_id IS NULL)::INT + (polymer_name IS NULL)::INT + (polymer_type IS NULL)::INT + (molecular_weight_kda IS NULL)::INT + (supplier IS NULL)::INT + (created_at IS NULL)::INT) AS null_cells FROM p_accepted UNION ALL SELECT 'formulations', sum((formulation_id IS NULL)::INT + (formulation_code IS NULL)::INT + (polymer_id IS NULL)::INT + (polymer_conc_pct IS NULL)::INT + (mixing_speed_rpm IS NULL)::INT + (temperature_c IS NULL)::INT + (drug_loading_pct IS NULL)::INT + (solvent IS NULL)::INT + (created_at IS NULL)::INT) FROM f_accepted UNION ALL SELECT 'batches', sum((batch_id IS NULL)::INT + (batch_code IS NULL)::INT + (formulation_id IS NULL)::INT + (batch_date IS NULL)::INT + (is_valid IS NULL)::INT + (yield_pct IS NULL)::INT + (failure_reason IS NULL)::INT + (notes IS NULL)::INT + (created_at IS NULL)::INT) FROM (SELECT batch_id, batch_code, formulation_id,
       CAST(strptime(regexp_replace(batch_date, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '%Y-%m-%d') AS DATE) AS batch_date,
       is_valid = 1 AS is_valid, yield_pct,
       coalesce(failure_reason, 'No failure — valid batch') AS failure_reason, notes,
       CAST(strptime(created_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS created_at
FROM b_accepted) UNION ALL SELECT 'release_profiles', sum((measurement_id IS NULL)::INT + (batch_id IS NULL)::INT + (time_point_hours IS NULL)::INT + (cumulative_release_pct IS NULL)::INT + (ph_value IS NULL)::INT + (created_at IS NULL)::INT) FROM (SELECT measurement_id, batch_id, CAST(trunc(time_point_hours) AS BIGINT) AS time_point_hours,
       cumulative_release_pct, ph_value, CAST(strptime(created_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS created_at
FROM r_accepted))
