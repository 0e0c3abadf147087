SELECT 'polymers' AS table_name, status, count(*) AS distinct_rows, sum(copies) AS incoming_rows FROM p_report GROUP BY status UNION ALL SELECT 'formulations' AS table_name, status, count(*) AS distinct_rows, sum(copies) AS incoming_rows FROM f_report GROUP BY status UNION ALL SELECT 'batches' AS table_name, status, count(*) AS distinct_rows, sum(copies) AS incoming_rows FROM b_report GROUP BY status UNION ALL SELECT 'release_profiles' AS table_name, status, count(*) AS distinct_rows, sum(copies) AS incoming_rows FROM r_report GROUP BY status
