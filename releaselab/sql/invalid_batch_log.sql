SELECT batch_code, printf('F%03d', formulation_id) AS formulation_label, yield_pct, failure_reason FROM b_accepted WHERE is_valid = 0
