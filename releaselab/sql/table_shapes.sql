SELECT 'polymers' AS table_name, count(*) AS row_count, 6 AS column_count FROM polymers UNION ALL SELECT 'kinetic_params' AS table_name, count(*) AS row_count, 4 AS column_count FROM kinetic_params UNION ALL SELECT 'formulations' AS table_name, count(*) AS row_count, 9 AS column_count FROM formulations UNION ALL SELECT 'batches' AS table_name, count(*) AS row_count, 9 AS column_count FROM batches UNION ALL SELECT 'release_profiles' AS table_name, count(*) AS row_count, 6 AS column_count FROM release_profiles
