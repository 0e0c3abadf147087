SELECT formulation_id, formulation_code, created_at, copies, status, reason FROM f_report
