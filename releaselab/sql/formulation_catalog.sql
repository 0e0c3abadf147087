SELECT formulation_code, p.polymer_name, polymer_conc_pct, mixing_speed_rpm, temperature_c, drug_loading_pct, solvent FROM f_accepted f JOIN p_accepted p USING (polymer_id)
