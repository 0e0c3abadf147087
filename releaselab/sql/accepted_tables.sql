-- Accepted rows and load reports of the four base tables, as common table
-- expressions for the reference queries. Rows are taken in order of
-- (created_at, id, remaining columns with NULLs first); a row that breaks a
-- not-null, range or date rule is invalid; a valid row is kept unless an
-- earlier kept row holds one of its unique keys, decided in rounds (a
-- recursive CTE) exactly as the sequential insert-or-ignore; a kept row is
-- accepted when its parent is accepted, else an orphan.
p_distinct AS (
    SELECT polymer_id, polymer_name, polymer_type, molecular_weight_kda, supplier, created_at, count(*) AS copies FROM polymers GROUP BY ALL
), p_checked AS (
    SELECT *, CASE WHEN polymer_id IS NULL THEN 'null:polymer_id' WHEN polymer_name IS NULL THEN 'null:polymer_name' WHEN polymer_type IS NULL THEN 'null:polymer_type' END AS invalid_reason FROM p_distinct
), p_ordered AS (
    SELECT *, row_number() OVER (ORDER BY created_at, polymer_id, polymer_name ASC NULLS FIRST, polymer_type ASC NULLS FIRST, molecular_weight_kda ASC NULLS FIRST, supplier ASC NULLS FIRST) AS ord FROM p_checked WHERE invalid_reason IS NULL
), p_rounds AS (
    SELECT ord, polymer_id, polymer_name, NULL::BOOLEAN AS kept, NULL::VARCHAR AS conflict_key, 0 AS step FROM p_ordered
    UNION ALL
    SELECT ord, polymer_id, polymer_name,
        CASE WHEN kept IS NOT NULL THEN kept WHEN coalesce(k0 < ord, false) OR coalesce(k1 < ord, false) THEN false WHEN (u0 IS NULL OR u0 >= ord) AND (u1 IS NULL OR u1 >= ord) THEN true END,
        CASE WHEN conflict_key IS NOT NULL THEN conflict_key
             WHEN (kept = false OR (coalesce(k0 < ord, false) OR coalesce(k1 < ord, false))) AND (u0 IS NULL OR u0 >= ord) AND (u1 IS NULL OR u1 >= ord) THEN CASE WHEN coalesce(k0 < ord, false) THEN 'key:polymer_id' WHEN coalesce(k1 < ord, false) THEN 'key:polymer_name' END END,
        step + 1
    FROM (
        SELECT *, min(CASE WHEN kept IS NULL THEN ord END) OVER (PARTITION BY polymer_id) AS u0,
        min(CASE WHEN kept IS NULL THEN ord END) OVER (PARTITION BY polymer_name) AS u1,
        min(CASE WHEN kept THEN ord END) OVER (PARTITION BY polymer_id) AS k0,
        min(CASE WHEN kept THEN ord END) OVER (PARTITION BY polymer_name) AS k1,
        count(*) FILTER (WHERE kept IS NULL OR (NOT kept AND conflict_key IS NULL)) OVER () AS pending
        FROM p_rounds
    ) WHERE pending > 0
), p_resolved AS (
    SELECT o.*, r.kept, r.conflict_key FROM p_ordered o
    JOIN (SELECT * FROM p_rounds WHERE step = (SELECT max(step) FROM p_rounds)) r USING (ord)
),
p_kept AS (
    SELECT polymer_id, polymer_name, polymer_type, molecular_weight_kda, supplier, created_at, copies FROM p_resolved WHERE kept
), p_accepted AS (
    SELECT r.* FROM p_kept r WHERE true 
), p_report AS (
    SELECT polymer_id, polymer_name, polymer_type, molecular_weight_kda, supplier, created_at, copies, 'invalid' AS status, invalid_reason AS reason FROM p_checked WHERE invalid_reason IS NOT NULL
    UNION ALL
    SELECT polymer_id, polymer_name, polymer_type, molecular_weight_kda, supplier, created_at, copies, 'conflict', conflict_key FROM p_resolved WHERE NOT kept
    UNION ALL
    SELECT r.polymer_id, r.polymer_name, r.polymer_type, r.molecular_weight_kda, r.supplier, r.created_at, r.copies,
        'accepted',
        CAST(NULL AS VARCHAR)
    FROM p_kept r
),
f_distinct AS (
    SELECT formulation_id, formulation_code, polymer_id, polymer_conc_pct, mixing_speed_rpm, temperature_c, drug_loading_pct, solvent, created_at, count(*) AS copies FROM formulations GROUP BY ALL
), f_checked AS (
    SELECT *, CASE WHEN formulation_id IS NULL THEN 'null:formulation_id' WHEN formulation_code IS NULL THEN 'null:formulation_code' WHEN polymer_id IS NULL THEN 'null:polymer_id' WHEN polymer_conc_pct IS NULL THEN 'null:polymer_conc_pct' WHEN mixing_speed_rpm IS NULL THEN 'null:mixing_speed_rpm' WHEN temperature_c IS NULL THEN 'null:temperature_c' WHEN drug_loading_pct IS NULL THEN 'null:drug_loading_pct' WHEN solvent IS NULL THEN 'null:solvent' WHEN coalesce(NOT (polymer_conc_pct BETWEEN 1 AND 50), false) THEN 'range:polymer_conc_pct' WHEN coalesce(NOT (mixing_speed_rpm BETWEEN 100 AND 1200), false) THEN 'range:mixing_speed_rpm' WHEN coalesce(NOT (drug_loading_pct BETWEEN 1 AND 40), false) THEN 'range:drug_loading_pct' END AS invalid_reason FROM f_distinct
), f_ordered AS (
    SELECT *, row_number() OVER (ORDER BY created_at, formulation_id, formulation_code ASC NULLS FIRST, polymer_id ASC NULLS FIRST, polymer_conc_pct ASC NULLS FIRST, mixing_speed_rpm ASC NULLS FIRST, temperature_c ASC NULLS FIRST, drug_loading_pct ASC NULLS FIRST, solvent ASC NULLS FIRST) AS ord FROM f_checked WHERE invalid_reason IS NULL
), f_rounds AS (
    SELECT ord, formulation_code, formulation_id, NULL::BOOLEAN AS kept, NULL::VARCHAR AS conflict_key, 0 AS step FROM f_ordered
    UNION ALL
    SELECT ord, formulation_code, formulation_id,
        CASE WHEN kept IS NOT NULL THEN kept WHEN coalesce(k0 < ord, false) OR coalesce(k1 < ord, false) THEN false WHEN (u0 IS NULL OR u0 >= ord) AND (u1 IS NULL OR u1 >= ord) THEN true END,
        CASE WHEN conflict_key IS NOT NULL THEN conflict_key
             WHEN (kept = false OR (coalesce(k0 < ord, false) OR coalesce(k1 < ord, false))) AND (u0 IS NULL OR u0 >= ord) AND (u1 IS NULL OR u1 >= ord) THEN CASE WHEN coalesce(k0 < ord, false) THEN 'key:formulation_id' WHEN coalesce(k1 < ord, false) THEN 'key:formulation_code' END END,
        step + 1
    FROM (
        SELECT *, min(CASE WHEN kept IS NULL THEN ord END) OVER (PARTITION BY formulation_id) AS u0,
        min(CASE WHEN kept IS NULL THEN ord END) OVER (PARTITION BY formulation_code) AS u1,
        min(CASE WHEN kept THEN ord END) OVER (PARTITION BY formulation_id) AS k0,
        min(CASE WHEN kept THEN ord END) OVER (PARTITION BY formulation_code) AS k1,
        count(*) FILTER (WHERE kept IS NULL OR (NOT kept AND conflict_key IS NULL)) OVER () AS pending
        FROM f_rounds
    ) WHERE pending > 0
), f_resolved AS (
    SELECT o.*, r.kept, r.conflict_key FROM f_ordered o
    JOIN (SELECT * FROM f_rounds WHERE step = (SELECT max(step) FROM f_rounds)) r USING (ord)
),
f_kept AS (
    SELECT formulation_id, formulation_code, polymer_id, polymer_conc_pct, mixing_speed_rpm, temperature_c, drug_loading_pct, solvent, created_at, copies FROM f_resolved WHERE kept
), f_accepted AS (
    SELECT r.* FROM f_kept r WHERE true AND r.polymer_id IN (SELECT polymer_id FROM p_accepted)
), f_report AS (
    SELECT formulation_id, formulation_code, polymer_id, polymer_conc_pct, mixing_speed_rpm, temperature_c, drug_loading_pct, solvent, created_at, copies, 'invalid' AS status, invalid_reason AS reason FROM f_checked WHERE invalid_reason IS NOT NULL
    UNION ALL
    SELECT formulation_id, formulation_code, polymer_id, polymer_conc_pct, mixing_speed_rpm, temperature_c, drug_loading_pct, solvent, created_at, copies, 'conflict', conflict_key FROM f_resolved WHERE NOT kept
    UNION ALL
    SELECT r.formulation_id, r.formulation_code, r.polymer_id, r.polymer_conc_pct, r.mixing_speed_rpm, r.temperature_c, r.drug_loading_pct, r.solvent, r.created_at, r.copies,
        CASE WHEN r.polymer_id NOT IN (SELECT polymer_id FROM p_accepted) THEN 'orphan' ELSE 'accepted' END,
        CASE WHEN r.polymer_id NOT IN (SELECT polymer_id FROM p_accepted) THEN 'parent:polymer_id' END
    FROM f_kept r
),
b_distinct AS (
    SELECT batch_id, batch_code, formulation_id, batch_date, is_valid, yield_pct, failure_reason, notes, created_at, count(*) AS copies FROM batches GROUP BY ALL
), b_checked AS (
    SELECT *, CASE WHEN batch_id IS NULL THEN 'null:batch_id' WHEN batch_code IS NULL THEN 'null:batch_code' WHEN formulation_id IS NULL THEN 'null:formulation_id' WHEN batch_date IS NULL THEN 'null:batch_date' WHEN is_valid IS NULL THEN 'null:is_valid' WHEN coalesce(NOT (regexp_full_match(regexp_replace(batch_date, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(regexp_replace(batch_date, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '%Y-%m-%d') IS NOT NULL), false) THEN 'date:batch_date' WHEN coalesce(NOT (is_valid IN (0, 1)), false) THEN 'range:is_valid' WHEN coalesce(NOT (yield_pct BETWEEN 0 AND 100), false) THEN 'range:yield_pct' END AS invalid_reason FROM b_distinct
), b_ordered AS (
    SELECT *, row_number() OVER (ORDER BY created_at, batch_id, batch_code ASC NULLS FIRST, formulation_id ASC NULLS FIRST, batch_date ASC NULLS FIRST, is_valid ASC NULLS FIRST, yield_pct ASC NULLS FIRST, failure_reason ASC NULLS FIRST, notes ASC NULLS FIRST) AS ord FROM b_checked WHERE invalid_reason IS NULL
), b_rounds AS (
    SELECT ord, batch_code, batch_id, NULL::BOOLEAN AS kept, NULL::VARCHAR AS conflict_key, 0 AS step FROM b_ordered
    UNION ALL
    SELECT ord, batch_code, batch_id,
        CASE WHEN kept IS NOT NULL THEN kept WHEN coalesce(k0 < ord, false) OR coalesce(k1 < ord, false) THEN false WHEN (u0 IS NULL OR u0 >= ord) AND (u1 IS NULL OR u1 >= ord) THEN true END,
        CASE WHEN conflict_key IS NOT NULL THEN conflict_key
             WHEN (kept = false OR (coalesce(k0 < ord, false) OR coalesce(k1 < ord, false))) AND (u0 IS NULL OR u0 >= ord) AND (u1 IS NULL OR u1 >= ord) THEN CASE WHEN coalesce(k0 < ord, false) THEN 'key:batch_id' WHEN coalesce(k1 < ord, false) THEN 'key:batch_code' END END,
        step + 1
    FROM (
        SELECT *, min(CASE WHEN kept IS NULL THEN ord END) OVER (PARTITION BY batch_id) AS u0,
        min(CASE WHEN kept IS NULL THEN ord END) OVER (PARTITION BY batch_code) AS u1,
        min(CASE WHEN kept THEN ord END) OVER (PARTITION BY batch_id) AS k0,
        min(CASE WHEN kept THEN ord END) OVER (PARTITION BY batch_code) AS k1,
        count(*) FILTER (WHERE kept IS NULL OR (NOT kept AND conflict_key IS NULL)) OVER () AS pending
        FROM b_rounds
    ) WHERE pending > 0
), b_resolved AS (
    SELECT o.*, r.kept, r.conflict_key FROM b_ordered o
    JOIN (SELECT * FROM b_rounds WHERE step = (SELECT max(step) FROM b_rounds)) r USING (ord)
),
b_kept AS (
    SELECT batch_id, batch_code, formulation_id, batch_date, is_valid, yield_pct, failure_reason, notes, created_at, copies FROM b_resolved WHERE kept
), b_accepted AS (
    SELECT r.* FROM b_kept r WHERE true AND r.formulation_id IN (SELECT formulation_id FROM f_accepted)
), b_report AS (
    SELECT batch_id, batch_code, formulation_id, batch_date, is_valid, yield_pct, failure_reason, notes, created_at, copies, 'invalid' AS status, invalid_reason AS reason FROM b_checked WHERE invalid_reason IS NOT NULL
    UNION ALL
    SELECT batch_id, batch_code, formulation_id, batch_date, is_valid, yield_pct, failure_reason, notes, created_at, copies, 'conflict', conflict_key FROM b_resolved WHERE NOT kept
    UNION ALL
    SELECT r.batch_id, r.batch_code, r.formulation_id, r.batch_date, r.is_valid, r.yield_pct, r.failure_reason, r.notes, r.created_at, r.copies,
        CASE WHEN r.formulation_id NOT IN (SELECT formulation_id FROM f_accepted) THEN 'orphan' ELSE 'accepted' END,
        CASE WHEN r.formulation_id NOT IN (SELECT formulation_id FROM f_accepted) THEN 'parent:formulation_id' END
    FROM b_kept r
),
r_distinct AS (
    SELECT measurement_id, batch_id, time_point_hours, cumulative_release_pct, ph_value, created_at, count(*) AS copies FROM release_profiles GROUP BY ALL
), r_checked AS (
    SELECT *, CASE WHEN measurement_id IS NULL THEN 'null:measurement_id' WHEN batch_id IS NULL THEN 'null:batch_id' WHEN time_point_hours IS NULL THEN 'null:time_point_hours' WHEN cumulative_release_pct IS NULL THEN 'null:cumulative_release_pct' WHEN ph_value IS NULL THEN 'null:ph_value' WHEN coalesce(time_point_hours < 0, false) THEN 'range:time_point_hours' WHEN coalesce(NOT (cumulative_release_pct BETWEEN 0 AND 100), false) THEN 'range:cumulative_release_pct' END AS invalid_reason FROM r_distinct
), r_ordered AS (
    SELECT *, row_number() OVER (ORDER BY created_at, measurement_id, batch_id ASC NULLS FIRST, time_point_hours ASC NULLS FIRST, cumulative_release_pct ASC NULLS FIRST, ph_value ASC NULLS FIRST) AS ord FROM r_checked WHERE invalid_reason IS NULL
), r_rounds AS (
    SELECT ord, batch_id, measurement_id, time_point_hours, NULL::BOOLEAN AS kept, NULL::VARCHAR AS conflict_key, 0 AS step FROM r_ordered
    UNION ALL
    SELECT ord, batch_id, measurement_id, time_point_hours,
        CASE WHEN kept IS NOT NULL THEN kept WHEN coalesce(k0 < ord, false) OR coalesce(k1 < ord, false) THEN false WHEN (u0 IS NULL OR u0 >= ord) AND (u1 IS NULL OR u1 >= ord) THEN true END,
        CASE WHEN conflict_key IS NOT NULL THEN conflict_key
             WHEN (kept = false OR (coalesce(k0 < ord, false) OR coalesce(k1 < ord, false))) AND (u0 IS NULL OR u0 >= ord) AND (u1 IS NULL OR u1 >= ord) THEN CASE WHEN coalesce(k0 < ord, false) THEN 'key:measurement_id' WHEN coalesce(k1 < ord, false) THEN 'key:batch_id,time_point_hours' END END,
        step + 1
    FROM (
        SELECT *, min(CASE WHEN kept IS NULL THEN ord END) OVER (PARTITION BY measurement_id) AS u0,
        min(CASE WHEN kept IS NULL THEN ord END) OVER (PARTITION BY batch_id, time_point_hours) AS u1,
        min(CASE WHEN kept THEN ord END) OVER (PARTITION BY measurement_id) AS k0,
        min(CASE WHEN kept THEN ord END) OVER (PARTITION BY batch_id, time_point_hours) AS k1,
        count(*) FILTER (WHERE kept IS NULL OR (NOT kept AND conflict_key IS NULL)) OVER () AS pending
        FROM r_rounds
    ) WHERE pending > 0
), r_resolved AS (
    SELECT o.*, r.kept, r.conflict_key FROM r_ordered o
    JOIN (SELECT * FROM r_rounds WHERE step = (SELECT max(step) FROM r_rounds)) r USING (ord)
),
r_kept AS (
    SELECT measurement_id, batch_id, time_point_hours, cumulative_release_pct, ph_value, created_at, copies FROM r_resolved WHERE kept
), r_accepted AS (
    SELECT r.* FROM r_kept r WHERE true AND r.batch_id IN (SELECT batch_id FROM b_accepted)
), r_report AS (
    SELECT measurement_id, batch_id, time_point_hours, cumulative_release_pct, ph_value, created_at, copies, 'invalid' AS status, invalid_reason AS reason FROM r_checked WHERE invalid_reason IS NOT NULL
    UNION ALL
    SELECT measurement_id, batch_id, time_point_hours, cumulative_release_pct, ph_value, created_at, copies, 'conflict', conflict_key FROM r_resolved WHERE NOT kept
    UNION ALL
    SELECT r.measurement_id, r.batch_id, r.time_point_hours, r.cumulative_release_pct, r.ph_value, r.created_at, r.copies,
        CASE WHEN r.batch_id NOT IN (SELECT batch_id FROM b_accepted) THEN 'orphan' ELSE 'accepted' END,
        CASE WHEN r.batch_id NOT IN (SELECT batch_id FROM b_accepted) THEN 'parent:batch_id' END
    FROM r_kept r
)
