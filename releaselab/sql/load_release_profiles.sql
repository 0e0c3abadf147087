SELECT measurement_id, batch_id, created_at, copies, status, reason FROM r_report
