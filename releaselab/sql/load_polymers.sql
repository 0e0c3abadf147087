SELECT polymer_id, polymer_name, created_at, copies, status, reason FROM p_report
