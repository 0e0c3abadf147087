SELECT batch_id, batch_code, created_at, copies, status, reason FROM b_report
