SELECT DISTINCT 'formulations' AS table_name, formulation_id AS child_id, 'polymer_id' AS parent_column, polymer_id AS parent_id FROM formulations WHERE polymer_id IS NOT NULL AND polymer_id NOT IN (SELECT polymer_id FROM polymers WHERE polymer_id IS NOT NULL)
UNION
SELECT DISTINCT 'batches', batch_id, 'formulation_id', formulation_id FROM batches WHERE formulation_id IS NOT NULL AND formulation_id NOT IN (SELECT formulation_id FROM formulations WHERE formulation_id IS NOT NULL)
UNION
SELECT DISTINCT 'release_profiles', measurement_id, 'batch_id', batch_id FROM release_profiles WHERE batch_id IS NOT NULL AND batch_id NOT IN (SELECT batch_id FROM batches WHERE batch_id IS NOT NULL)
