SELECT batch_id, batch_code, formulation_id,
       CAST(strptime(regexp_replace(batch_date, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '%Y-%m-%d') AS DATE) AS batch_date,
       is_valid = 1 AS is_valid, yield_pct,
       coalesce(failure_reason, 'No failure — valid batch') AS failure_reason, notes,
       CAST(strptime(created_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS created_at
FROM b_accepted
