SELECT b.batch_id, b.batch_code, f.polymer_id, f.polymer_conc_pct FROM b_accepted b JOIN f_accepted f USING (formulation_id) WHERE b.is_valid = 1
