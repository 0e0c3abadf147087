SELECT b.batch_id, g.h AS time_point_hours, count(r.measurement_id) AS reading_count, count(r.measurement_id) > 0 AS has_reading
FROM (SELECT batch_id, batch_code, formulation_id,
       CAST(strptime(regexp_replace(batch_date, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '%Y-%m-%d') AS DATE) AS batch_date,
       is_valid = 1 AS is_valid, yield_pct,
       coalesce(failure_reason, 'No failure — valid batch') AS failure_reason, notes,
       CAST(strptime(created_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS created_at
FROM b_accepted) b CROSS JOIN (SELECT unnest([0, 1, 2, 4, 8, 12, 24, 48]) AS h) g
LEFT JOIN (SELECT measurement_id, batch_id, CAST(trunc(time_point_hours) AS BIGINT) AS time_point_hours,
       cumulative_release_pct, ph_value, CAST(strptime(created_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS created_at
FROM r_accepted) r ON r.batch_id = b.batch_id AND r.time_point_hours = g.h WHERE b.is_valid GROUP BY b.batch_id, g.h
